"""Preparing text for language-model training: tokens, packing, quality and duplicates."""
