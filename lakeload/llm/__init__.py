"""Operators for preparing text corpora: filtering, near-duplicates, secrets, personal data,
language-model scores, tokenization and packing. Each module holds one operator and the job
that applies it to a table."""
