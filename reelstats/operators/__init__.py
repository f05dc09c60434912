"""Reusable relational building blocks: dimension lookups, aggregates, ordering."""
