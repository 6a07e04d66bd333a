"""Sinks: CSV exports, versioned tables, Kafka publishing and streaming sinks."""
