"""Structured Streaming jobs: the metric log and weight snapshots arrive as
files; every job keeps its state in a shared folder keyed by micro-batch id,
so a stopped query resumes from its checkpoint without counting a batch
twice, and its final result equals the batch job over the same rows."""
