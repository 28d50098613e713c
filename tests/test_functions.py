import re
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tributary.functions import pyhelpers
from tributary.functions.ids import is_uuid_like, uuid_from
from tributary.functions.text import SNAKE_CASE_PATTERN, snake_case
from tributary.functions.timefmt import iso_timestamp, millis_between

UTC = timezone.utc

ISO_CASES = [
    ("2026-03-02T00:25:45+02:00", datetime(2026, 3, 1, 22, 25, 45, tzinfo=UTC)),
    ("2026-03-02T06:19Z", datetime(2026, 3, 2, 6, 19, tzinfo=UTC)),
    ("2026-03-13", datetime(2026, 3, 13, tzinfo=UTC)),
    ("2026-03-01T01:34:47.672Z", datetime(2026, 3, 1, 1, 34, 47, 672000, tzinfo=UTC)),
    ("2026-03-02T04:50:25.932359", datetime(2026, 3, 2, 4, 50, 25, 932359, tzinfo=UTC)),
    ("2026-03-01T01:34:47.1234567-05:30", datetime(2026, 3, 1, 7, 4, 47, 123456, tzinfo=UTC)),
    ("2026-13-45T99:00:00Z", None),
    ("yesterday", None),
    ("", None),
    ("NaT", None),
    (None, None),
]


def test_iso_timestamp(spark):
    df = spark.createDataFrame([(t,) for t, _ in ISO_CASES], "t string")
    got = [r.ts for r in df.select(iso_timestamp(F.col("t")).alias("ts")).collect()]
    for (text, want), ts in zip(ISO_CASES, got):
        if want is None:
            assert ts is None, text
        else:
            assert ts.replace(tzinfo=UTC) == want, text


def test_millis_between_truncates(spark):
    df = spark.createDataFrame([(datetime(2026, 1, 1, 0, 0, 0, 900), datetime(2026, 1, 1, 0, 0, 1, 100))],
                               "s timestamp, e timestamp")
    r = df.select(millis_between(F.col("s"), F.col("e")).alias("a"), millis_between(F.col("e"), F.col("s")).alias("b")).first()
    assert (r.a, r.b) == (999, -999)


def test_run_id_shapes(spark):
    cases = {
        "f6970a67-db08-4b30-b05a-bc4331b34d9c": True,
        "F6970A67-DB08-4B30-B05A-BC4331B34D9C": True,
        "urn:uuid:f6970a67-db08-4b30-b05a-bc4331b34d9c": True,
        "{f6970a67db084b30b05abc4331b34d9c}": True,
        "f6970a67-db08-4b30-b05a": False,
        "run-1": False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "r string")
    got = {r.r: r.ok for r in df.select("r", is_uuid_like(F.col("r")).alias("ok")).collect()}
    assert got == cases


def test_uuid_from_is_deterministic(spark):
    df = spark.createDataFrame([("a", "b"), ("a", "b"), ("a", None), ("ab", "")], "x string, y string")
    ids = [r.u for r in df.select(uuid_from(F.col("x"), F.col("y")).alias("u")).collect()]
    assert ids[0] == ids[1] and len({ids[0], ids[2], ids[3]}) == 3
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", i) for i in ids)


def _python_snake(s: str) -> str:
    return re.sub(SNAKE_CASE_PATTERN, lambda m: "_" + m.group(1), s).lower()


@pytest.mark.parametrize("name", ["MyXMLBasedApplication", "ETLROUTESJob", "readings-daily load",
                                  "  claims__Step  ", "simple", "A", "Execute InsertIntoHadoopFsRelationCommand"])
def test_snake_case_matches_regex_semantics(spark, name):
    got = spark.createDataFrame([(name,)], "n string").select(snake_case(F.col("n")).alias("s")).first().s
    assert got == _python_snake(name)


def test_snake_case_vector(spark):
    got = spark.createDataFrame([("MyXMLBasedApplication",)], "n string").select(snake_case(F.col("n"))).first()[0]
    assert got == "my_xml_based_application"


def test_read_schema_split():
    assert pyhelpers.split_read_schema("struct<id:bigint,v:string,d:decimal(18,2),s:struct<a:int,b:int>,m:map<string,int>>") == [
        {"name": "id", "type": "long"}, {"name": "v", "type": "string"}, {"name": "d", "type": "decimal(18,2)"},
        {"name": "s", "type": "struct"}, {"name": "m", "type": "map"}]
    assert pyhelpers.split_read_schema("int") is None


def test_canonical_json_cleaning():
    doc = '{"b": null, "a": [null, {}, {"x": null}, 1, {"y": 2}], "c": {}, "d": [], "e": {"z": null}}'
    assert pyhelpers.canonical_json(doc) == '{"a":[1,{"y":2}],"c":{},"d":[],"e":{}}'
    assert pyhelpers.canonical_json("[1]") is None
    assert pyhelpers.canonical_json('{"a":') is None
