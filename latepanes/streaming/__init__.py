"""Structured Streaming jobs: the payment stream, stateful dedup, panes and sinks."""
