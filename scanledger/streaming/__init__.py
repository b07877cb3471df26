"""Structured Streaming jobs over tables that grow as files land."""
