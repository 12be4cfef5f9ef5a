"""Structured Streaming: continuous landing, continuous cleaning and live aggregates.

Every query keeps its progress in a checkpoint folder, so a stopped query restarts where it
left off, and writes with exactly-once file sinks or idempotent per-batch change logs.
"""
