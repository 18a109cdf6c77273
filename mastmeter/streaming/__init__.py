"""Structured Streaming jobs: the speed layer and the live outputs that run alongside it."""
