"""Preparation of training data for language models: scoring, deduplicating, cleaning, mixing and packing text."""
