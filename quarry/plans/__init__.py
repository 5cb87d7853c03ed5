"""End-to-end jobs, one module per data domain.  Each job takes
``(spark, data_dir)``, reads the Parquet tables it needs from ``data_dir`` and
returns a DataFrame; parameters have defaults so the jobs run unattended."""
