"""What was true when: facets, owners, volumes and outages over time, from received run events.

All functions take parsed messages (`tributary.sources.lineage.parse_messages`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.operators.events import event_facets, fold_run_rows, run_datasets, run_event_rows
from tributary.operators.timeline import in_ranges, periods, running
from tributary.session import small_partitions
from tributary.sources.lineage import distinct_events

DATASET = ["namespace", "name"]
JOB = ["job_namespace", "job_name"]


def json_value(text: Column) -> Column:
    """A text that is equal for equal JSON values, whatever the order of members; text that is no JSON stands for itself."""
    return F.coalesce(F.to_json(F.try_parse_json(text)), text)


def facet_history(parsed: DataFrame) -> DataFrame:
    """Every value that each facet of each entity has had, with the time from which it held and that of the next value.

    Of several values at one time the last counts: by the rank of the event
    (starts first), then by message, then by place in the event. A value that
    equals the one before it as JSON continues it. A facet that later events
    leave out stays valid.
    """
    with small_partitions(parsed.sparkSession):
        return _facet_periods(parsed).checkpoint(eager=True)


def _facet_periods(parsed: DataFrame) -> DataFrame:
    rows = event_facets(parsed)
    entity = ["entity_type", "entity_key", "facet_name"]
    at_time = rows.groupBy(*entity, "event_ts").agg(F.max_by("payload", F.struct("rank", "msg_id", "place")).alias("payload"))
    values = at_time.withColumn("value", F.sha2(json_value(F.col("payload")), 256))
    held = periods(values, entity, ["event_ts"], ["value"], [F.min_by("payload", "event_ts").alias("payload")])
    return held.select(*entity, F.col("starts").alias("valid_from"), F.col("next_starts").alias("valid_to"), "payload")


def facets_as_of(history: DataFrame, moment: dt.datetime | Column) -> DataFrame:
    """The facets that held at a moment, from the result of `facet_history`."""
    at = moment if isinstance(moment, Column) else F.lit(moment)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def _writes(parsed: DataFrame, producers: bool = False) -> DataFrame:
    """Completed runs (none of FAIL or ABORT) with a readable time, as `written_at`, their job and, if asked, their producers."""
    events = run_event_rows(parsed, {"producer": F.col("ev.producer")} if producers else None)
    runs = fold_run_rows(events, [F.collect_set("producer").alias("x_producers")] if producers else None)
    return runs.where("state = 'COMPLETE' and completed_at is not null").withColumn("written_at", F.col("completed_at"))


def dataset_owners(parsed: DataFrame) -> DataFrame:
    """Per dataset, the jobs that were its last writer, one after the other, with the time of each, its runs and producers."""
    outputs = run_datasets(parsed, require_job=True).where("direction = 'output'").drop("direction")
    writes = outputs.join(_writes(parsed, producers=True).select("run_id", *JOB, "written_at", "x_producers"), "run_id")
    named = F.array_sort(F.array_distinct(F.flatten(F.collect_set("x_producers"))))
    owners = periods(writes, DATASET, ["written_at", "run_id"], JOB, [F.count(F.lit(1)).alias("n_runs"), named.alias("producers")])
    return owners.select(*DATASET, "period", *JOB, F.col("starts").alias("owned_from"), F.col("next_starts").alias("owned_to"), "n_runs", "producers")


def dataset_volumes(parsed: DataFrame) -> DataFrame:
    """Per write of a dataset that tells its row count: rows, bytes, the mean row count of the writes before it, and the ratio to that.

    The statistics of a run's output come from its latest message that has a row count.
    """
    def number(facet: Column, name: str) -> Column:
        return F.get_json_object(facet, f"$.{name}").try_cast("bigint")

    outputs = F.transform("ev.outputs", lambda d, at: F.struct(
        d["namespace"].alias("namespace"), d["name"].alias("name"), at.alias("place"),
        number(d["outputFacets"]["outputStatistics"], "rowCount").alias("row_count"), number(d["outputFacets"]["outputStatistics"], "size").alias("size")))
    counted = distinct_events(parsed, {"run_id": F.col("ev.run.runId"), "outputs": outputs}).select("run_id", "msg_id", F.inline("outputs"))
    latest = counted.where("row_count is not null and namespace is not null and name is not null").groupBy("run_id", *DATASET).agg(
        F.max_by(F.struct("row_count", "size"), F.struct("msg_id", "place")).alias("of"))
    volumes = latest.join(_writes(parsed).select("run_id", "written_at"), "run_id").select(*DATASET, "run_id", "written_at", "of.*")
    order = ["written_at", "run_id"]
    before = running(in_ranges(volumes, DATASET, order), DATASET, order, totals={
        "rows_before": F.col("row_count").cast("decimal(38,0)"), "writes_before": F.lit(1).cast("long")})
    usual = F.when(F.col("writes_before") > 0, F.col("rows_before").cast("double") / F.col("writes_before"))
    return before.withColumn("usual_rows", usual).select(
        *DATASET, "run_id", "written_at", "row_count", "size", "usual_rows",
        F.when(F.col("usual_rows") != 0, F.col("row_count") / F.col("usual_rows")).alias("ratio"))


def job_outages(parsed: DataFrame) -> DataFrame:
    """Per job, each series of failed runs, from the start of the first to the start of the next run that succeeded.

    Aborted and unfinished runs, and runs without a start, neither begin nor end an outage.
    """
    runs = fold_run_rows(run_event_rows(parsed)).where("started_at is not null and state in ('FAIL', 'COMPLETE')")
    series = periods(runs, JOB, ["started_at", "run_id"], ["state"], [
        F.count(F.lit(1)).alias("n_failed"), F.min_by("run_id", F.struct("started_at", "run_id")).alias("first_run_id")])
    # successes and failures alternate, so every other series is an outage
    outage = F.ceil(F.col("period") / 2)
    first = series.where("period = 1").select(*JOB, (F.col("state") == "FAIL").alias("begins_failed"))
    failed = series.where("state = 'FAIL'").join(first, JOB)
    return failed.select(
        *JOB, F.when(F.col("begins_failed"), outage).otherwise(F.floor(F.col("period") / 2)).cast("int").alias("outage"),
        F.col("starts").alias("failed_from"), F.col("next_starts").alias("recovered_at"), "n_failed", "first_run_id")


def dataset_usage(parsed: DataFrame) -> DataFrame:
    """Per written dataset, how often it was written, how many jobs read it, when last, and how many writes nobody has read since.

    A run that also writes the dataset is no reader of it.
    """
    runs = fold_run_rows(run_event_rows(parsed)).select("run_id", *JOB, "state", "completed_at", "last_event_ts")
    sides = run_datasets(parsed, require_job=True).groupBy("run_id", *DATASET).agg(F.bool_or(F.col("direction") == "output").alias("writes"))
    used = sides.join(runs, "run_id")
    written = used.where("writes and state = 'COMPLETE' and completed_at is not null")
    reads = used.where("not writes").groupBy(*DATASET).agg(F.max("last_event_ts").alias("last_read"), F.count_distinct(F.struct(*JOB)).alias("n_reading_jobs"))
    times = written.groupBy(*DATASET, "completed_at").agg(F.count(F.lit(1)).alias("n"))
    unread = F.col("last_read").isNull() | (F.col("completed_at") > F.col("last_read"))
    return times.join(reads, DATASET, "left").groupBy(*DATASET).agg(
        F.sum("n").alias("n_writes"), F.max("completed_at").alias("last_write"), F.coalesce(F.max("n_reading_jobs"), F.lit(0).cast("long")).alias("n_reading_jobs"),
        F.max("last_read").alias("last_read"), F.coalesce(F.sum(F.when(unread, F.col("n"))), F.lit(0).cast("long")).alias("n_unread_writes"))


def bad_data_readers(parsed: DataFrame) -> DataFrame:
    """Runs that started on a dataset whose latest quality check had failed, with the failed assertion and the time of the check.

    Of checks at the same time a failed one wins.
    """
    kind = "assertions array<struct<assertion: string, column: string, success: boolean>>"

    def checks(d: Column) -> Column:
        own = F.from_json(d["inputFacets"]["dataQualityAssertions"], kind)["assertions"]
        return F.coalesce(own, F.from_json(d["facets"]["dataQualityAssertions"], kind)["assertions"])

    inputs = F.transform("ev.inputs", lambda d: F.struct(d["namespace"].alias("namespace"), d["name"].alias("name"), checks(d).alias("checks")))
    events = run_event_rows(parsed, {"inputs": inputs})
    runs = fold_run_rows(events).where("started_at is not null").select("run_id", *JOB, "started_at")
    listed = events.select("run_id", "event_ts", F.inline("inputs")).where("namespace is not null and name is not null")
    check = ["assertion", "column_name"]
    results = listed.where("event_ts is not null").select(*DATASET, "event_ts", F.inline("checks")).withColumnRenamed("column", "column_name")
    checked = results.groupBy(*DATASET, *check, "event_ts").agg(F.bool_and(F.coalesce("success", F.lit(True))).alias("success"))
    # each reader looks back along every kind of check that its dataset has had
    kinds = checked.select(*DATASET, *check).distinct()
    readers = listed.select("run_id", *DATASET).distinct().join(runs, "run_id").join(kinds, DATASET)
    no_run = [F.lit(None).cast("string").alias(name) for name in ("run_id", *JOB)]
    points = checked.select(*DATASET, *check, F.col("event_ts").alias("at"), F.lit(0).alias("reads"), "success", *no_run).unionByName(
        readers.select(*DATASET, *check, F.col("started_at").alias("at"), F.lit(1).alias("reads"), F.lit(None).cast("boolean").alias("success"), "run_id", *JOB))
    keys, order = [*DATASET, *check], ["at", "reads", "run_id"]
    found = running(in_ranges(points, keys, order), keys, order, latest={"last_check": F.when(F.col("success").isNotNull(), F.struct("at", "success"))})
    return found.where("reads = 1 and not last_check.success").select("run_id", *JOB, *DATASET, *check, F.col("last_check.at").alias("checked_at"))
