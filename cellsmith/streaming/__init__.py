"""Structured Streaming versions of the jobs that must keep up with arrivals.

Every stream keeps its progress in a checkpoint folder, writes each
micro-batch idempotently (a replayed batch rewrites the same output), and so
survives restarts without losing or double-applying input.
"""
