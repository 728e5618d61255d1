"""Preparing text corpora for training language models: cleaning, de-duplication, counting and mixing."""
