"""A PySpark star schema, reports and data quality checks for crime incident records."""
