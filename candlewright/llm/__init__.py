"""Preparation of language-model training text: filtering, deduplication, mixing, sharding and packing."""
