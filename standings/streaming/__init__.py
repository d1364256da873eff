"""Structured Streaming versions of the build: continuous bronze, silver and gold."""
