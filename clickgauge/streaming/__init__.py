"""Structured Streaming jobs; each can be stopped and resumed from its checkpoint."""
