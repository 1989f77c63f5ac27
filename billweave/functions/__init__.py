"""Column expressions that run entirely in the JVM and do not depend on the session time zone."""
