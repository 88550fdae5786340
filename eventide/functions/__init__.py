"""Column expressions for JSON values, mixed timestamps and resume tokens.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation with no Python in the hot path.
"""
