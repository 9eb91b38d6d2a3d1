"""Lake tables: versioned Parquet tables, append-only batch tables and search-index exports.

A *table* is a folder of immutable versions. Writing a table writes a new version folder
with Spark's committer; the version becomes current only once Spark has committed it
(``_SUCCESS`` present), so a failed or interrupted write leaves the previous version in
place. Nothing is ever deleted: old versions stay until an operator removes them.

A *batch table* is a folder of batches keyed by a batch id, with a manifest of small entries that name
the committed ones and the range of their rows. A job that only concerns a range opens only the batches in
it, however many there are. Its rows are the union of its committed batches, so re-running a committed batch is a no-op and a batch
interrupted half-way is simply written again. This is the resumable merge target of the
upsert and streaming jobs. Small batches are merged into larger folders as they gather, so the number of folders to list
and open grows with the logarithm of the number of batches. One job at a time writes to a batch table.

The lake root is ``spark.marquee.lake`` when set, else ``<spark.checkpoint.dir>/marquee``.
Only a local session may fall back to a fresh temporary folder; a cluster session must
name a shared folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid
from collections import defaultdict
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

LAKE_CONF = "spark.marquee.lake"
SUCCESS = "_SUCCESS"
MANIFEST = "_manifest"
MERGES = "_merges"
FOLDERS = "_folders"
MERGED_AT_ONCE = 100
# Layout version of the tables and stream state kept in the lake. A release that changes
# what a job writes or how it resumes bumps it, so new code never resumes old state.
STATE_VERSION = 6


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _jvm_fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, jpath = _jvm_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def entry_names(spark: SparkSession, path: str) -> list[str]:
    """Sorted names of all that lies in the folder ``path``, fetched as one text however many there are."""
    fs, jpath = _jvm_fs(spark, path)
    if not fs.exists(jpath):
        return []
    jvm = spark.sparkContext._jvm
    paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(jpath))
    text = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(paths).mkString("\n")
    return sorted(p.rsplit("/", 1)[-1] for p in text.split("\n") if p)


def touch(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file; fails if it already exists."""
    fs, jpath = _jvm_fs(spark, path)
    out = fs.create(jpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, jpath = _jvm_fs(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


LOCAL_FALLBACK_CONF = "spark.marquee.localRoot"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    The session's checkpoint folder is set from that setting when needed. On a local
    master with no such setting, a fresh temporary folder is taken once per session and
    used for checkpoints and the lake; a cluster session without it is an error.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    fallback = spark.conf.get(LOCAL_FALLBACK_CONF, None)
    if fallback:
        return fallback
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder for the cluster")
    root = tempfile.mkdtemp(prefix="marquee-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{root}/checkpoints")
    spark.conf.set(LOCAL_FALLBACK_CONF, root)
    return root


def lake_root(spark: SparkSession) -> str:
    root = spark.conf.get(LAKE_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/marquee"


def input_tag(*parts: str) -> str:
    """Short stable tag naming the inputs of a job, so runs over different inputs never mix."""
    return hashlib.sha1("\x00".join(parts).encode("utf-8")).hexdigest()[:12]


def files_tag(spark: SparkSession, path: str) -> str:
    """Tag of the files at ``path``: their names, sizes and modification times."""
    fs, jpath = _jvm_fs(spark, path)
    found, files = [], fs.listFiles(jpath, True)
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath()}:{f.getLen()}:{f.getModificationTime()}")
    return input_tag(path, *sorted(found))


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """Lake folder of one job over one set of inputs, under the current layout version."""
    return f"{lake_root(spark)}/{job}-v{STATE_VERSION}/{input_tag(*inputs)}"


def new_version() -> str:
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, table_path: str) -> list[str]:
    return [
        v
        for v in list_dirs(spark, table_path)
        if v.startswith("v") and path_exists(spark, f"{table_path}/{v}/{SUCCESS}")
    ]


def write_table(df: DataFrame, table_path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table; it replaces the previous version once committed."""
    version_path = f"{table_path}/{new_version()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version_path)
    return version_path


def current_version(spark: SparkSession, table_path: str) -> str | None:
    versions = committed_versions(spark, table_path)
    return f"{table_path}/{versions[-1]}" if versions else None


def read_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the current version of a table."""
    version = current_version(spark, table_path)
    if version is None:
        raise FileNotFoundError(f"no committed version of {table_path}")
    return spark.read.parquet(version)


def save_and_reload(df: DataFrame, table_path: str) -> DataFrame:
    """Write ``df`` as the table's new version and return the written rows.

    Reading back cuts the lineage, so later steps restart from the table rather than
    from the raw inputs if an executor is lost.
    """
    version_path = write_table(df, table_path)
    return df.sparkSession.read.parquet(version_path)


# ---------------------------------------------------------------------------
# Batch tables: resumable, idempotent appends.


class BatchFolder(NamedTuple):
    """A folder of a batch table: its name, the range of its rows (texts, empty if unknown) and the batches in it."""

    name: str
    low: str
    high: str
    batches: list[str]


def batch_folders(spark: SparkSession, table_path: str) -> tuple[int, list[BatchFolder]]:
    """Number of merges so far, and the folders that hold the committed batches.

    The last merge lists the folders of its time; each batch since then has an entry of its own.
    """
    merges = entry_names(spark, f"{table_path}/{MERGES}")
    found = []
    if merges:
        listed = read_text(spark, f"{table_path}/{merges[-1].split('~')[1]}/{FOLDERS}")
        for name, low, high, *batches in (line.split("\t") for line in listed.split("\n")):
            found.append(BatchFolder(name, low, high, batches))
    for entry in entry_names(spark, f"{table_path}/{MANIFEST}/{len(merges)}"):
        batch_id, attempt, low, high = entry.rsplit("~", 3)
        found.append(BatchFolder(f"batch-{batch_id}~{attempt}", low, high, [batch_id]))
    return len(merges), found


def committed_batches(spark: SparkSession, table_path: str, span: tuple[int, int] | None = None) -> dict[str, str]:
    """Map of batch id to the folder that holds the batch, alone or merged with others.

    With ``span`` only batches that may hold rows in that range, by the range noted when they were written.
    """
    out: dict[str, str] = {}
    for folder in batch_folders(spark, table_path)[1]:
        if span is None or not folder.low or (int(folder.low) <= span[1] and int(folder.high) >= span[0]):
            for batch_id in folder.batches:
                out.setdefault(batch_id, f"{table_path}/{folder.name}")
    return out


def merge_batches(spark: SparkSession, table_path: str, schema, keep: Collection[str] = (), order: str | None = None, at_once: int | None = None) -> bool:
    """Write ``at_once`` (``MERGED_AT_ONCE``) or more folders of like size as one; return whether there were as many.

    A folder counts as of like size with those that hold the same power of ``at_once`` batches, so a row is only rewritten once per power.
    Batches in ``keep`` stay as they are. The column ``order`` sorts the rows, so that range filters skip files. The merged
    folder counts once its entry is there; a merge that stops before leaves the table as it was. The folders merged stay too, for
    readers that began earlier.
    """
    at_once = at_once or MERGED_AT_ONCE
    merges, folders = batch_folders(spark, table_path)
    sizes = defaultdict(list)
    for folder in folders:
        power, size = 0, len(folder.batches)
        while size >= at_once:
            power, size = power + 1, size // at_once
        if not set(keep) & set(folder.batches):
            sizes[power].append(folder)
    small = next((group for _, group in sorted(sizes.items()) if len(group) >= at_once), None)
    if small is None:
        return False
    name = f"merged-{uuid.uuid4().hex[:8]}"
    rows = spark.read.schema(schema).parquet(*(f"{table_path}/{folder.name}" for folder in small))
    if order:
        rows = rows.repartitionByRange(order).sortWithinPartitions(order)
    rows.write.mode("errorifexists").parquet(f"{table_path}/{name}")
    low, high = "", ""
    if all(folder.low for folder in small):
        low, high = str(min(int(folder.low) for folder in small)), str(max(int(folder.high) for folder in small))
    merged = BatchFolder(name, low, high, [batch_id for folder in small for batch_id in folder.batches])
    left = [folder for folder in folders if folder not in small]
    lines = ("\t".join([folder.name, folder.low, folder.high, *folder.batches]) for folder in [merged, *left])
    touch(spark, f"{table_path}/{name}/{FOLDERS}", "\n".join(lines))
    touch(spark, f"{table_path}/{MERGES}/{merges:08d}~{name}")
    return True


def append_batch(df: DataFrame, table_path: str, batch_id: str, span: tuple[int, int] | None = None) -> bool:
    """Append ``df`` as batch ``batch_id`` unless that batch is already committed.

    Returns True when rows were written. The batch counts once its entry is in the manifest; an earlier attempt
    without one is ignored by readers, so the batch is simply written again. ``span`` notes the range of the rows, in whatever number the
    table is probed by.
    """
    spark = df.sparkSession
    merges, folders = batch_folders(spark, table_path)
    if any(batch_id in folder.batches for folder in folders):
        return False
    attempt = uuid.uuid4().hex[:8]
    df.write.mode("errorifexists").parquet(f"{table_path}/batch-{batch_id}~{attempt}")
    low, high = span or ("", "")
    touch(spark, f"{table_path}/{MANIFEST}/{merges}/{batch_id}~{attempt}~{low}~{high}")
    return True


def read_batches(spark: SparkSession, table_path: str, schema, span: tuple[int, int] | None = None) -> DataFrame:
    """Union of the committed batches of a batch table, or of those that ``span`` may concern (empty with ``schema`` if none)."""
    batches = committed_batches(spark, table_path, span)
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*sorted(set(batches.values())))
