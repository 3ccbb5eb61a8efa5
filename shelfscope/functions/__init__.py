"""Column expressions. All except the Avro decoder use Spark built-in functions and run in the JVM."""
