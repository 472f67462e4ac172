"""Batch jobs that persist their results. Each job documents its rerun behaviour."""
