"""Structured Streaming jobs.

State is kept in tables instead of a state store, and every micro-batch is applied idempotently.
Late data is never dropped, and hot keys are pre-aggregated before the shuffle.
"""
