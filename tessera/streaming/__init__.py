"""Structured Streaming versions of the access-log and clickstream jobs."""
