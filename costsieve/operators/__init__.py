"""Reusable DataFrame transforms: ledger, metric rollups, price books, inventory,
recommendations, configurable joins and the findings algebra."""
