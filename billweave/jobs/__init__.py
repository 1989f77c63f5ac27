"""Batch entry points that write files or tables. Each job documents its rerun behavior."""
