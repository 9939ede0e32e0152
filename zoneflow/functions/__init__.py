"""Column expressions that take column names and run entirely in the JVM."""
