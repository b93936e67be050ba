"""Incremental consolidation of roster rows that arrive as a stream."""
