"""Column expressions. All run in the JVM, independent of the session time zone and ANSI mode."""
