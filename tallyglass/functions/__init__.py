"""Column expressions. All except the phi-K solver run inside the JVM."""
