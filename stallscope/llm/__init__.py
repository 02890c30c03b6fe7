"""Operators that turn a corpus of text documents into language-model training data."""
