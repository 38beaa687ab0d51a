"""Ready-made jobs taking ``(spark, data_dir)``, where ``data_dir`` holds the stored tables."""
