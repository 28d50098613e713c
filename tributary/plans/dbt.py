"""Jobs over dbt artifact files of many invocations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.operators import dbt
from tributary.sources.tables import read_table


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dbt_files", spread=True)


def read_dbt(spark: SparkSession, folder: str) -> DataFrame:
    """What each artifact directory holds and whether it is accepted."""
    return dbt.read_dbt(_files(spark, folder))


def dbt_model_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Models and sources each executed model reads."""
    return dbt.dbt_model_inputs(_files(spark, folder))


def dbt_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Schema fields per model and source."""
    return dbt.dbt_schemas(_files(spark, folder))


def dbt_output_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Output statistics per catalogued model."""
    return dbt.dbt_output_stats(_files(spark, folder))


def dbt_run_events(spark: SparkSession, folder: str) -> DataFrame:
    """Run events of executed models."""
    return dbt.dbt_run_events(_files(spark, folder))


def dbt_assertions(spark: SparkSession, folder: str) -> DataFrame:
    """Test results as assertions on tested models and sources."""
    return dbt.dbt_assertions(_files(spark, folder))


def dbt_test_events(spark: SparkSession, folder: str) -> DataFrame:
    """Test run events per tested model or source."""
    return dbt.dbt_test_events(_files(spark, folder))


def dbt_invocation_events(spark: SparkSession, folder: str) -> DataFrame:
    """Enclosing run events of each invocation."""
    return dbt.dbt_invocation_events(_files(spark, folder))


def dbt_test_health(spark: SparkSession, folder: str) -> DataFrame:
    """Test outcomes per project and tested node."""
    return dbt.dbt_test_health(_files(spark, folder))


def dbt_artifacts_to_events(spark: SparkSession, folder: str) -> DataFrame:
    """Run events of models, tests and invocations of every artifact set."""
    return dbt.dbt_artifact_events(_files(spark, folder), read_table(spark, folder, "connections"))
