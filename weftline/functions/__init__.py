"""Column expressions. All are composed of Spark built-in functions and run inside the JVM."""
