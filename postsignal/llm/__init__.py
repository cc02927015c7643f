"""Prepare training data for language models: filter, deduplicate, decontaminate, score, format and pack it."""
