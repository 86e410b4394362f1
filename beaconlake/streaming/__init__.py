"""Structured Streaming jobs that keep warehouse tables up to date.

Readings can arrive days late and must not be dropped, so no job sets a watermark and state can never be evicted.
State is kept in tables instead of Spark's state store. Each micro-batch appends a delta that is merged on read,
rather than rewriting existing state.
"""
