"""Operators that prepare text, page and vector corpora for model training."""
