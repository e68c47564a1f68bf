"""Column expressions for timestamps, interval buckets, stream names and JSON parsing."""
