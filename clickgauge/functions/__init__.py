"""Column functions composed from built-in Spark expressions."""
