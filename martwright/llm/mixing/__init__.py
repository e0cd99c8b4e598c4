"""Corpus resampling to match target weights for classifier-predicted domains."""
