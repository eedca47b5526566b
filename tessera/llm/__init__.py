"""Preparation of language-model training data: filtering, de-duplication, formatting and packing."""
