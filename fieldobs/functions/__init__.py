"""Column expressions. They take column names or SQL expressions and run entirely in the JVM."""
