"""Operators that clean and mix text corpora for training language models."""
