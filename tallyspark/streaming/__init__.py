"""Structured Streaming jobs that keep the ledger and its rollups current as lines arrive."""
