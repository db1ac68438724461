"""Multi-step jobs that change tables: ingestion, replay, attribution runs."""
