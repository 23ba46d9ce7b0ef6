"""Shared column expressions for numbers, timestamps, JSON and market data."""
