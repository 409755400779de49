"""Structured Streaming jobs over the arriving trip feed, and an incremental daily refresh."""
