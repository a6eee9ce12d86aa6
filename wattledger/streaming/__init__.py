"""Streaming jobs that incrementally update tables as input files arrive.

Late data is always accepted, so there are no watermarks. History is kept in the stored tables
rather than in the state store, and every micro-batch is idempotent and safe to replay.
"""
