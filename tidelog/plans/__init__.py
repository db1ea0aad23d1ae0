"""The named jobs. Each is a function of ``(spark, data_dir)`` returning a
DataFrame; ``data_dir`` holds the log exports as ``<table>.parquet``."""
