"""Structured Streaming jobs over arriving trips and observations."""
