"""Preparing text corpora for language models: filtering, de-duplication, encoding, packing."""
