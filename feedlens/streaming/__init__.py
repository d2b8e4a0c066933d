"""Structured Streaming jobs that keep stored results and the published site up to date."""
