"""Jobs: each function reads the ledger tables under a folder and returns a result DataFrame."""
