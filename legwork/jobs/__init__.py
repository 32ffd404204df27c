"""Batch jobs that write tables. Each job is idempotent and safe to rerun after an interruption."""
