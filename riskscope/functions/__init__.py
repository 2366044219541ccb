"""Column expressions (all JVM-side) and small numeric helpers."""
