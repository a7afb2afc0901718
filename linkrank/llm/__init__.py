"""Prepare LLM training data from crawled text: extraction, filtering, deduplication, mixing and tokenisation.

Each operator is a function from DataFrames to DataFrames. It selects its documented input columns and ignores
all others, regardless of their names. ``queries`` applies the operators to stored tables.

Nothing else in the library imports this package.
"""
