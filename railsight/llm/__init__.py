"""Operators that turn crawled pages and documents into language-model training data."""
