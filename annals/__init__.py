"""Change data capture (CDC) and SCD Type 2 history on plain Spark and Parquet."""
