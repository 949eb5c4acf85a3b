"""Document and passage deduplication, and benchmark decontamination."""
