"""Structured Streaming runs of the bronze load, the merges by key and the result tracking."""

__all__ = []
