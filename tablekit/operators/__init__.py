"""Reusable relational building blocks: summaries, rankings, sketches, deduplication."""
