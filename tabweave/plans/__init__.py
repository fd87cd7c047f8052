"""Named jobs.  Each takes ``(spark, data_dir)``, reads its tables from
``data_dir`` and returns a DataFrame; some also write their outputs under the
shared folder named by ``spark.checkpoint.dir``."""
