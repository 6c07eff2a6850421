"""Structured Streaming jobs that follow the landing area as landings arrive."""
