"""Column expressions: URLs, file names and text tests, all evaluated in the JVM."""
