"""Preparing text for training language models: filters, deduplication, mixing and packing."""
