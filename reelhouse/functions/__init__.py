"""Column expressions that clean and derive values. All use built-in Spark functions and run in the JVM."""
