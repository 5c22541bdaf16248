"""Incremental and streaming jobs: merged read store, per-key replaced tables, Structured Streaming."""
