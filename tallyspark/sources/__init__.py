"""Readers for the ledger tables and for raw CSV uploads."""
