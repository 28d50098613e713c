"""Jobs: each reads a folder of metadata tables and runs one operator.

Every job takes ``(spark, folder)`` and returns a DataFrame; nothing is
collected.  The folder holds one Parquet file per table.
"""
