"""Batch pipelines: words, favorite colors, account balances, enrichment, topics."""
