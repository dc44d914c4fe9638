"""Column-level building blocks: parsing, money arithmetic, dates and labels."""
