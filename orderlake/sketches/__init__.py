"""Compact, mergeable sketches for approximate queries on large tables, with known error bounds."""
