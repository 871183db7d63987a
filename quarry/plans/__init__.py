"""End-to-end jobs. Each public job takes ``(spark, base_dir)``, reads the input tables it
needs from ``base_dir`` (``<name>.parquet``) and returns a DataFrame; ``run_*`` functions
also write their tables and side outputs to an output folder."""
