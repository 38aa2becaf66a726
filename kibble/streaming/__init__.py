"""Structured Streaming jobs: feed file ingestion and continuously updated monthly revenue."""
