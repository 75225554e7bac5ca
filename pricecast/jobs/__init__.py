"""Batch jobs that update a warehouse. Each is idempotent and safe to rerun if interrupted."""
