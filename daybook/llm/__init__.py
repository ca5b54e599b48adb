"""Operators that clean, score, shard and encode text corpora for training language models."""
