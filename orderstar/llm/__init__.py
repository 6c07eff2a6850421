"""Operators that prepare text for training language models: cleaning,
deduplication, decontamination, scanning, tokenizing, scoring and formatting."""
