"""Jobs: each reads the raw tables of a folder and returns one result DataFrame.

Every job has the signature ``(spark, tables_dir)`` and reads
``<tables_dir>/<table>.parquet``; parameters have keyword defaults.
"""
