"""Structured Streaming jobs over an arriving transaction log."""
