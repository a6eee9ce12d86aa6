"""Column expressions and two small helpers that run in Python workers."""
