"""Where jobs keep their tables: one lasting lake folder per folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.sources import lake
from marquee.sources.raw import landed_path, read_landed

# Names of the landed raw deliveries inside a tables folder.
RAW_BASICS = "title_basics"
RAW_RATINGS = "title_ratings"
RAW_CATALOG = "catalog_titles"
RAW_EVENTS = "view_ratings"


RAW_TABLES = (RAW_BASICS, RAW_RATINGS, RAW_CATALOG, RAW_EVENTS)


def input_tag(spark: SparkSession, tables_dir: str) -> str:
    """Tag of the raw tables in the folder: it changes when a file is added or replaced."""
    paths = [landed_path(spark, tables_dir, name) for name in RAW_TABLES]
    return lake.input_tag(*(lake.files_tag(spark, p) for p in paths if lake.path_exists(spark, p)))


def lake_dir(spark: SparkSession, tables_dir: str) -> str:
    """Lasting lake folder of the jobs run over the raw tables in ``tables_dir``."""
    return lake.job_dir(spark, "lake", tables_dir.rstrip("/"))


def table(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Lasting path of a lake table: a new delivery replaces its rows, not its place."""
    return f"{lake_dir(spark, tables_dir)}/{name}"


def raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_landed(spark, tables_dir, name)


def save(df: DataFrame, tables_dir: str, name: str, delivery: str | None = None) -> DataFrame:
    """Write ``df`` as the lake table ``name`` (replacing the previous version) and reload it.

    The version notes the state of its inputs, for ``saved_for_inputs``: the raw tables in ``delivery`` if that is
    another folder than the one the table belongs to.
    """
    spark = df.sparkSession
    tag = input_tag(spark, delivery or tables_dir)
    version = lake.write_table(df, table(spark, tables_dir, name))
    lake.touch(spark, f"{version}/_inputs-{tag}")
    return spark.read.parquet(version)


def saved_for_inputs(spark: SparkSession, tables_dir: str, name: str) -> DataFrame | None:
    """The current rows of a lake table if they were made from the present inputs."""
    version = lake.current_version(spark, table(spark, tables_dir, name))
    if version and lake.path_exists(spark, f"{version}/_inputs-{input_tag(spark, tables_dir)}"):
        return spark.read.parquet(version)
    return None
