"""Readers and writers: declared tables, staged batches, uploads and the database sink."""
