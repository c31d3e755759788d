"""Structured Streaming versions of the batch loads, and real-time monitors on top of bronze."""
