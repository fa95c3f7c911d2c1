"""Continuous jobs on Structured Streaming: enrichment, topic monitors and feeds."""
