"""Monthly data quality checks. Each returns detailed results as a DataFrame rather than just pass or fail."""
