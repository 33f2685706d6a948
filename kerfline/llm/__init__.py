"""Training-data operators: clean, deduplicate, mix, tokenize and pack text corpora with Spark."""
