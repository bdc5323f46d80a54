"""Ready-to-run jobs over a folder of Parquet tables.

Each function takes ``(spark, folder)``, reads the tables it needs from
``folder`` (``<name>.parquet``) and returns its result as a DataFrame. Jobs
that store tables or models write below the session's shared folder
(``spark.checkpoint.dir``), in a fresh subfolder per run unless stated.
"""
