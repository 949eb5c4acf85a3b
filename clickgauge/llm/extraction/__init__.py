"""Extraction of article text, personal data (PII) and tokens from raw content."""
