"""Readers and writers for landed and curated tables."""
