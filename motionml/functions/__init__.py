"""Column helpers, train/test splits and accuracy figures (built-in Spark expressions)."""
