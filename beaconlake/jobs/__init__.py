"""Batch jobs that write warehouse tables or files. Each is safe to rerun after a failure."""
