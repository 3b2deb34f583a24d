"""Preparation of language-model training data: quality, toxicity, duplicates, secrets, licences, mixing, encoding."""
