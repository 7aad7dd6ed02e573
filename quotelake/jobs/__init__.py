"""Batch jobs on stored data. Each is safe to retry after a failure."""
