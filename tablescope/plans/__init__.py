"""Ready jobs over the service's stored tables, each a function `(spark, data_dir) -> DataFrame`."""
