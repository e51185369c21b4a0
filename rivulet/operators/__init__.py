"""Relational building blocks: filters, lookups, reshaping, aggregates and statistics."""
