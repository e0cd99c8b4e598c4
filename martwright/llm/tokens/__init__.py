"""Tokenization, detokenization and token id storage."""
