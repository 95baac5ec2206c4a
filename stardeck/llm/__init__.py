"""Operators that prepare text and web corpora for language-model training."""
