from pyspark.sql import functions as F

from tributary.sources.event_logs import read_event_logs


def test_lines_of_split_files_keep_their_numbers(spark, tmp_path):
    files = {
        "app-1.log": "".join(f"{{\"n\": {k}}}{'x' * (k % 37)}\n" * (k % 5 != 0) + "\n" * (k % 5 == 0) for k in range(900)),
        "app-2_1": "\n\nlast line without an end é\r\n{\"cut",
        "notes.txt": "one\n" + "y" * 5000 + "\n\nend\n",
        "app-3": "",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    expected = sorted((name, k, line) for name, text in files.items() for k, line in enumerate(text.split("\n"), 1) if line)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("700", "4096", "128m"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            log = read_event_logs(spark, str(tmp_path))
            found = log.withColumn("name", F.regexp_extract("file_path", "([^/]+)$", 1)).collect()
            assert sorted((r.name, r.line_no, r.line) for r in found) == expected
            # a filter by file must not change how the rest is numbered
            one = log.where(F.col("file_path").endswith("notes.txt")).collect()
            assert sorted(r.line_no for r in one) == [1, 2, 4]
        spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {r.app_id for r in found} == {"app-1", "app-2", "notes.txt"}
