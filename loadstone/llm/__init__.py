"""Operators for preparing LLM training data: filtering, deduplication, search and tokenization.

This package requires the `llm` extra. Nothing else in the library imports it.
"""
