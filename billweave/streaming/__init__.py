"""Structured Streaming jobs whose results do not depend on batching or restarts."""
