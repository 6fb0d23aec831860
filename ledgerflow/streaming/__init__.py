"""Streaming jobs over arriving fact rows."""
