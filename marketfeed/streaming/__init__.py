"""Streaming jobs. Each stores its tables and checkpoint in one directory and can be stopped safely at any time."""
