"""Operators for the raw notification feed: unpacking, validation, responses and monitoring."""
