"""Streaming load and aggregation jobs that apply the same rules as their batch counterparts."""
