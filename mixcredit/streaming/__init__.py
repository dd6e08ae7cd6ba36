"""Structured Streaming jobs: standardize exports and total spend as files land."""
