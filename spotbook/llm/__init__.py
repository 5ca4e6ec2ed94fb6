"""Text preprocessing for LLM training: filtering, deduplication, tokenization and packing.

Nothing else in the library imports this package. README.md in this folder describes the operators.
"""
