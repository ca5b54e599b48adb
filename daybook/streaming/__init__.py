"""Structured Streaming versions of the landing-to-bronze and current-state jobs."""
