"""Ingestion of raw venue messages into the event feed, and decoding of the feed into typed events."""
