"""Preparing text corpora for training language models: sharding, deduplication,
quality and toxicity scores, source mixing, chat formatting and packing."""
