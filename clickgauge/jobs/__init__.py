"""Batch jobs that read their input, apply operators and publish tables."""
