"""Reusable filters and joins over the catalogue tables, and the co-star graph."""
