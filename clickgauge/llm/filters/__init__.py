"""Language and quality filters for documents."""
