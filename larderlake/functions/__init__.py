"""Column expressions shared by every layer. All of them run inside the JVM."""
