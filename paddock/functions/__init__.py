"""Column expressions used across the jobs (scalar, JVM-side, no Python UDFs)."""
