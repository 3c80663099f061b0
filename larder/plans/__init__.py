"""Runnable jobs over a folder of tables, one function ``job(spark, data_dir)`` each.

A job reads the tables it needs as ``{data_dir}/{name}.parquet``. Jobs that write
(lake, index, stream sinks, checkpoints) do so below a fresh folder under the session's
``spark.checkpoint.dir`` and return what they wrote, read back.
"""
