"""Operators that clean, score, mix and encode a corpus of texts for training language models."""
