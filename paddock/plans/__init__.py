"""The jobs: each module holds DataFrame-level functions plus a ``(spark, data_dir)`` entry per job."""
