"""Column expressions that run in the JVM and support both batch and streaming DataFrames."""
