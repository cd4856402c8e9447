"""Ready-made document jobs. Each job function takes ``(spark, source_dir)``, where
``source_dir`` holds one ``<table>.parquet`` per source view, and returns a DataFrame."""
