"""Shuffles of wide rows take more partitions for more data."""

from pyspark.sql import functions as F

from tributary.session import SMALL_PARTITIONS, small_partitions


def test_partitions_grow_with_the_data_and_settings_return(spark):
    names = ["spark.sql.shuffle.partitions", *SMALL_PARTITIONS]
    usual = spark.conf.get(names[0])
    spark.conf.set(names[0], "1")
    try:
        before = [spark.conf.get(name, None) for name in names]
        rows = spark.range(3_000_000).select(F.sha2(F.col("id").cast("string"), 256).alias("text"))
        with small_partitions(spark):
            parts = rows.repartitionByRange("text").groupBy(F.spark_partition_id()).count().count()
        assert parts > 3
        assert [spark.conf.get(name, None) for name in names] == before
    finally:
        spark.conf.set(names[0], usual)
