"""Structured Streaming jobs. Each can be stopped at any time and restarted from its checkpoint."""
