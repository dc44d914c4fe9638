"""Lazy DataFrame operators: upload bookkeeping, cleaning, reports, spikes and forecasts."""
