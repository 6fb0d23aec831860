"""Operators that prepare text for training language models: cleaning, near-duplicate search, mixing and encoding."""
