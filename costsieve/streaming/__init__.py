"""Incremental ingestion with Structured Streaming: exactly-once appends of billing
export lines and daily metric totals with late-point handling."""
