"""Operators for preparing language-model training data: tokenizing, filtering, de-duplicating, sharding."""
