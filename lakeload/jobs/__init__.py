"""Batch jobs that read from storage, apply operators and persist the result. All are safe to rerun."""
