"""Column expressions. Every function maps Columns to a Column and stays
inside Spark's JVM-side expression engine, so plans keep whole-stage codegen."""
