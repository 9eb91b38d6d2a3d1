"""Readers for raw deliveries.

Raw deliveries are all-string tables bound by column name. They arrive either as text
files (tab-separated title files, comma-separated catalog files) or already landed as
Parquet with string columns. Column binding is always by header name, never by position,
so extra or reordered columns are harmless.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.lake import path_exists


def _by_name(spark: SparkSession, path: str | list[str], options: dict[str, str], file_column: str | None = None) -> DataFrame:
    """Text files bound by their own headers: files that order their columns alike are read together.

    A column that some files lack is NULL there, and a folder of empty files has no columns. ``file_column`` names a column
    that gets each row's file.
    """

    def read(files: str | list[str]) -> DataFrame:
        rows = spark.read.options(**options).csv(files)
        return rows.select("*", F.col("_metadata.file_path").alias(file_column)) if file_column else rows

    alike = list(files_by_header(spark, path).values())
    if len(alike) < 2:
        return read(path)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), map(read, alike))


def files_by_header(spark: SparkSession, path: str | list[str]) -> dict[str, list[str]]:
    """First line of the text files at ``path``, with the files that begin with it.

    One job finds the first lines of all files where the files are read; only lines and names come back.
    """
    place = {"file": F.col("_metadata.file_path"), "start": F.col("_metadata.file_block_start"), "line": F.monotonically_increasing_id()}
    lines = spark.read.text(path).select("value", *(c.alias(name) for name, c in place.items()))
    firsts = lines.where("start = 0").groupBy("file").agg(F.min_by("value", "line").alias("header"))
    alike: dict[str, list[str]] = {}
    for row in firsts.orderBy("file").collect():
        alike.setdefault(row.header.removesuffix("\r"), []).append(unquote(row.file))
    return alike


def read_tsv(spark: SparkSession, path: str | list[str], **options) -> DataFrame:
    """Tab-separated text with a header; every column is a string and ``\\N`` is NULL.

    Quoting is off, so a title that begins with a quote keeps it literally instead of
    swallowing the following fields. Gzipped files (``.tsv.gz``) are decompressed by the
    executors, one task per file.
    """
    opts = {"sep": "\t", "header": "true", "nullValue": "\\N", "quote": "", "inferSchema": "false"}
    opts.update({k: str(v) for k, v in options.items()})
    return _by_name(spark, path, opts)


def read_csv(spark: SparkSession, path: str | list[str], file_column: str | None = None, **options) -> DataFrame:
    """Comma-separated text with a header and quoted fields; every column is a string.

    Quoted fields may hold commas, doubled quotes and line breaks (``multiLine``), so each
    file is read by one task; deliver large catalogs as many files. ``file_column`` names a
    column that gets the file of each row.
    """
    opts = {
        "header": "true",
        "multiLine": "true",
        "quote": '"',
        "escape": '"',
        "inferSchema": "false",
        # An unquoted empty field becomes this text and then NULL, which keeps it apart from quoted empty text.
        "nullValue": "\x01",
    }
    opts.update({k: str(v) for k, v in options.items()})
    return _by_name(spark, path, opts, file_column)


def write_tsv(df: DataFrame, path: str) -> None:
    """Add gzipped, tab-separated files to the folder ``path``, as ``read_tsv`` reads them.

    Fields are not quoted, so a row that holds a tab or a line break can't be delivered and is left out.
    """
    whole = reduce(lambda a, b: a & b, (~F.coalesce(F.col(c), F.lit("")).rlike(r"[\t\r\n]") for c in df.columns))
    kept = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    form = {"sep": "\t", "header": "true", "nullValue": "\\N", "emptyValue": "", "quote": "", "compression": "gzip"}
    df.where(whole).write.mode("append").options(**form, **kept).csv(path)


def write_csv(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Add comma-separated files with quoted fields to the folder ``path``, as ``read_csv`` reads them.

    NULL is an empty field, and empty text a quoted one. ``partition_by`` names a column whose values become sub-folders.
    """
    kept = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    writer = df.write.mode("append").options(header="true", quote='"', escape='"', **kept)
    (writer.partitionBy(partition_by) if partition_by else writer).csv(path)


def read_parquet(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """A landed table in Parquet, nested columns included."""
    if isinstance(path, str):
        return spark.read.parquet(path)
    return spark.read.parquet(*path)


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named landed table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


TEXT_READERS = {"tsv": read_tsv, "tsv.gz": read_tsv, "csv": read_csv, "csv.gz": read_csv}


def landed_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Path of a table as it was delivered: Parquet if there, else a text file or a folder of text files."""
    landed = table_path(tables_dir, name)
    texts = (f"{landed.removesuffix('parquet')}{ending}" for ending in TEXT_READERS)
    return next((p for p in (landed, *texts) if path_exists(spark, p)), landed)


def read_landed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The rows of a delivered table, whichever of the known forms it has."""
    path = landed_path(spark, tables_dir, name)
    ending = path.removeprefix(table_path(tables_dir, name).removesuffix("parquet"))
    return TEXT_READERS.get(ending, read_parquet)(spark, path)
