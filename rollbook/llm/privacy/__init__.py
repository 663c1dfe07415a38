"""Replace PII and secrets in text with realistic, keyed surrogates, using only built-in Spark functions."""
