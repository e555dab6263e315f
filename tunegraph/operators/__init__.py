"""Reusable DataFrame operators: relational, topic records, graph query, harvest, lookup, sketches."""
