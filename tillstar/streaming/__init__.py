"""Structured Streaming over a landing folder: incremental loads and
running monitors, one landed file per micro-batch."""
