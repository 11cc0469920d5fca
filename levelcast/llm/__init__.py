"""Preparation of text corpora for training language models: filtering,
de-duplication, mixing, formatting, tokenising, packing and vector search."""
