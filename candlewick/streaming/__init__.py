"""Continuous ingestion and feature maintenance with Structured Streaming."""
