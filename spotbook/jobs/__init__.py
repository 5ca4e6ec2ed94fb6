"""Batch jobs: each reads its inputs, updates a warehouse in one transaction and reports row counts.

Jobs are atomic and idempotent: an interrupted job commits nothing and a rerun adds no duplicates.
"""
