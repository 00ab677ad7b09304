"""Column expressions (JSON decoding, text encodings), all built from Spark built-ins."""
