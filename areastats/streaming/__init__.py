"""Continuous landing of fetched estimates with Structured Streaming."""
