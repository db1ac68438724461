"""Structured Streaming jobs: continuous touchpoint upserts and attribution."""
