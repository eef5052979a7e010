"""Structured Streaming runners: bounded replays with end-of-input window
closing, idempotent micro-batch writers and keyed upsert tables."""
