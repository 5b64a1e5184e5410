"""Structured Streaming jobs over the trade feed and the vendor landing folder."""
