"""Football feeds to a star-schema warehouse, as Spark DataFrame jobs."""
