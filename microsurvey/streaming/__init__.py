"""Structured Streaming jobs that keep reports current as deliveries arrive."""
