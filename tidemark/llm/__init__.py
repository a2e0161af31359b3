"""Operators that prepare documents, pages and vectors for language-model training."""
