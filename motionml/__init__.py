"""Spark jobs for wide labelled sensor tables: import raw CSV drops, validate and
identify every line, store tables and models safely, select features by
correlation, train and gate a classifier, score and evaluate, in batch and as
Structured Streaming jobs."""
