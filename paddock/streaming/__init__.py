"""Structured Streaming jobs over landed payloads, lap rows and timing rows."""
