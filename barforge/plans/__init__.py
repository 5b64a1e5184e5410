"""Jobs: each reads the stored tables from a folder and returns a DataFrame.

A job function takes ``(spark, tables_dir)``. Jobs that store layers write
them below the shared checkpoint folder (``spark.checkpoint.dir``), in a
subfolder named after the tables folder, replacing their previous output.
"""
