"""Structured Streaming jobs: notification streams, streaming ingest and streaming loads.

Each job checkpoints its progress under a folder of the caller's choosing and writes every
micro-batch's output into a folder named after the micro-batch id with overwrite semantics, so a
micro-batch replayed after a failure replaces its own output instead of adding to it.
"""
