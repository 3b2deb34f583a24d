"""Structured Streaming jobs: landing the message stream, live monitors, streaming medallion."""
