"""Structured Streaming versions of the staging, the warehouse upsert and the refresh."""
