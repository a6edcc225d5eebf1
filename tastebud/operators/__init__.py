"""Reusable DataFrame operators: ranking, likes and affinity, graphs, sketches."""
