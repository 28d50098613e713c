"""Run a small Spark application with event logging on (used by tests)."""

import sys

from pyspark.sql import SparkSession

log_dir, out_dir = sys.argv[1], sys.argv[2]
spark = (SparkSession.builder.master("local[2]").appName("MyXMLBasedApplication")
         .config("spark.ui.enabled", "false").config("spark.eventLog.enabled", "true")
         .config("spark.eventLog.dir", log_dir).config("spark.eventLog.compress", "false")
         .config("spark.eventLog.rolling.enabled", "false").getOrCreate())
spark.range(0, 1000, 1, 4).selectExpr("id", "id % 7 AS v").write.mode("overwrite").parquet(f"{out_dir}/numbers")
spark.read.parquet(f"{out_dir}/numbers").where("v = 3").write.mode("overwrite").parquet(f"{out_dir}/threes")
spark.stop()
