"""Read Spark event-log directories into the log-line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_event_logs(spark: SparkSession, path: str) -> DataFrame:
    """(app_id, file_path, line_no, line) of every log file under ``path``.

    Large files are read by many tasks, each a block of
    spark.sql.files.maxPartitionBytes. A first pass counts the lines of each
    block, so numbers are exact without any task seeing a whole file.
    Blank lines are left out but counted. Lines end with a line feed only.

    Logs written with spark.eventLog.compress need decompressing first. The
    application id is taken from the file name (``app-...``, without rolling
    suffixes or extensions), or is that name.
    """
    lines = spark.read.format("text").option("lineSep", "\n").load(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
    # ids rise by one within a block, as one task reads it from start to end
    blocks = lines.groupBy("file_path", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    name = F.regexp_extract("file_path", r"([^/]+)$", 1)
    app = F.regexp_extract("file_path", r"((?:app|local|application)[-_][A-Za-z0-9\-_]*?)(?:\.[a-z0-9]+)?(?:_\d+)?(?:/[^/]*)?$", 1)
    return lines.where("line != ''").join(blocks, ["file_path", "block"]).select(
        F.when(app != "", app).otherwise(name).alias("app_id"), "file_path",
        (F.col("before") + F.col("at") - F.col("first") + 1).alias("line_no"), "line")
