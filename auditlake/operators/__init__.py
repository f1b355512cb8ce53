"""Table operators of the audit: each takes and returns DataFrames, lazily."""
