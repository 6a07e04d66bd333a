"""Structured Streaming queries: the high-value feed, running statistics,
the rolling high-value buffer, landing, dashboards and the monitor."""
