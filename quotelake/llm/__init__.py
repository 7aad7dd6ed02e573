"""Text preprocessing for LLM training: filtering, deduplication, PII handling, tokenization and sharding.

Each operator takes and returns DataFrames. Nothing else in the library depends on this package.
"""
