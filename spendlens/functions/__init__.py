"""Column expressions shared by the analyses; all run inside the JVM."""
