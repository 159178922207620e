"""Structured Streaming jobs over files that land in folders.

Every job keeps its progress in a checkpoint folder, so a stopped job
resumes where it left off without repeating or skipping files. Per-batch
results are written to folders keyed by batch id and overwritten on replay,
so a replayed batch does not count twice. No watermark is set: a late,
back-dated record still updates its day or key.
"""
