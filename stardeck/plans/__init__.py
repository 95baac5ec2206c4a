"""Complete jobs. Each job function takes ``(spark, root)``, where ``root`` is
the folder holding the input tables as ``<name>.parquet``."""
