"""Structured Streaming jobs over the bar table and the trade ledger."""
