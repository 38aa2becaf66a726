"""Sources and sinks: CSV feed loading and named table stores (Parquet, JDBC, any Spark format)."""
