"""Readers and writers for input tables, the event feed and streaming sink tables."""
