"""Complete jobs and reports, each a function of ``(spark, tables_dir, ...)``.

``tables_dir`` is a folder holding one Parquet table per name (``messages``,
``things``, ``channels``, ...).  Reports return a DataFrame; jobs that store
results write them under a fresh folder in the cluster's shared checkpoint
folder and return what they stored, read back.
"""
