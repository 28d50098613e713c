"""URL rules by a sort-merge range join, in DataFrame operations only.

A host's labels in reverse order ("net.example.www.") make a rule's host the
prefix of all its subdomains, and a prefix covers an interval of the sorted
keys. Such intervals are nested or apart. One sorted sweep over interval ends
and URLs therefore keeps a stack: the rule at level d of a URL's stack is the
last one opened at that level. The sweep runs over range partitions, so neither
a busy host nor a long rule list lands in one task.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.operators.quantiles import carry_forward, prefix_count

#: Sorts after every other character.
_END = "\U0010ffff"
_OPEN, _POINT, _CLOSE = 0, 1, 2


def _lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add `host` (A-Z as a-z) and `path`; both are empty for a null URL or one without "://"."""
    at = F.instr(F.col(url), "://")
    rest = F.when(at > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")
    host = _lower(F.regexp_extract(rest, "^[^/?#]*", 0))
    return pages.withColumns({"host": F.coalesce(host, F.lit("")), "path": F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))})


def host_key(host: Column) -> Column:
    """The host's labels in reverse order, each with a dot after it."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def active_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """(key, level, prefix) for each key of `points` and each of `prefixes` that it starts with.

    Both have one column, `key`, of distinct values. Level 1 is the shortest prefix.
    """
    opened = prefixes.select("key", F.lit(_OPEN).alias("kind"), F.col("key").alias("prefix"))
    closed = prefixes.select(F.concat("key", F.lit(_END)).alias("key"), F.lit(_CLOSE).alias("kind"), F.lit(None).cast("string").alias("prefix"))
    events = opened.unionByName(closed).unionByName(points.select("key", F.lit(_POINT).alias("kind"), F.lit(None).cast("string").alias("prefix")))
    order = ["key", "kind"]
    counted = prefix_count(events.withColumn("opens", F.col("kind") == _OPEN), [], order, "opens", "n_opened")
    counted = prefix_count(counted.withColumn("closes", F.col("kind") == _CLOSE), [], order, "closes", "n_closed")
    depth = F.col("n_opened") - F.col("n_closed")
    levels = F.when(F.col("kind") == _OPEN, F.array(depth + 1)).when((F.col("kind") == _POINT) & (depth > 0), F.sequence(F.lit(1).cast("long"), depth))
    stacked = counted.select(*order, "prefix", F.explode(levels).alias("level"))
    filled = carry_forward(stacked, ["level"], order, ["prefix"])
    return filled.where(F.col("kind") == _POINT).select("key", "level", F.col("prefix_filled").alias("prefix"))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """`pages` with host, path, rule and verdict.

    `rules` has host, path and verdict. A rule fits its host and all subdomains
    where the URL's path starts with the rule's. The longest host that has a
    fitting path wins, then the longest path; rules that repeat with different
    verdicts block if any does. Without a rule the verdict is `otherwise`. Rules
    with a null are left out, and their hosts may be written in capitals. Columns of `pages` with the names added are replaced.
    """
    rules = (
        rules.where("host is not null and path is not null and verdict is not null").withColumn("host", _lower(F.col("host")))
        .groupBy("host", "path").agg(F.max(F.struct((F.col("verdict") == "block").alias("blocks"), "verdict"))["verdict"].alias("verdict"))
        .withColumn("host_prefix", host_key(F.col("host")))
        .select("host_prefix", "verdict", F.concat("host", "path").alias("rule"), F.concat("host_prefix", F.lit("\n"), "path").alias("prefix"))
    )
    parsed = with_host_and_path(pages, url)
    places = parsed.select("host", "path").distinct().withColumn("host_key", host_key(F.col("host")))
    hosts = active_prefixes(places.select(F.col("host_key").alias("key")).distinct(), rules.select(F.col("host_prefix").alias("key")).distinct())
    # under each rule host of its stack, a URL's path lies within the intervals of that host's rules
    tried = places.join(hosts.withColumnsRenamed({"key": "host_key", "prefix": "host_prefix"}), "host_key").select(
        "host", "path", F.col("level").alias("host_level"), F.concat("host_prefix", F.lit("\n"), "path").alias("key"))
    paths = active_prefixes(tried.select("key").distinct(), rules.select(F.col("prefix").alias("key")).distinct())
    best = (
        tried.join(paths, "key").groupBy("host", "path").agg(F.max(F.struct("host_level", "level", "prefix"))["prefix"].alias("prefix"))
        .join(rules.select("prefix", "rule", "verdict"), "prefix").drop("prefix")
    )
    return parsed.drop("rule", "verdict").join(best, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(otherwise)))
