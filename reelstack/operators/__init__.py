"""Reusable relational building blocks: upserts, change sets, surrogate keys,
distributed order statistics and stable row ids."""
