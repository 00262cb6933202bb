"""Spark session helpers and shared scratch locations."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str = "local[*]",
    app_name: str = "furlong",
    shuffle_partitions: int = 8,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects.

    Adaptive execution stays on so that joins whose small side turns out to be
    small at run time become broadcast joins, and skewed join partitions are
    split. The web UI is off.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep streaming progress or write intermediate
    tables put them here, because a cluster names this folder on storage that
    every executor can reach. When it is unset, a folder inside the session's
    warehouse is used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        # The warehouse is the session's shared table location; use a folder
        # inside it and record the choice so later jobs reuse it.
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = f"{warehouse}/furlong-checkpoints"
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Set ``spark.checkpoint.dir`` to ``default`` only when it is unset."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        spark.conf.set("spark.checkpoint.dir", default)
        current = default
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(current)
    return current


# Folders named within each open block of temporary_tables.
_SCRATCH: list[list[str]] = []


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one job run."""
    path = f"{checkpoint_root(spark)}/furlong/{name}-{uuid.uuid4().hex[:12]}"
    for made in _SCRATCH:
        made.append(path)
    return path


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders that were named within the block once it ends.

    Whatever is still needed afterwards must have been written to a folder named before it.
    """
    made: list[str] = []
    _SCRATCH.append(made)
    try:
        yield
    finally:
        _SCRATCH[:] = [other for other in _SCRATCH if other is not made]
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    This cuts the lineage, so that a lost executor costs no recomputation of earlier
    steps, and lets several later steps use one result without keeping it cached.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_INITIAL = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SPLIT = "spark.sql.files.maxPartitionBytes"
FINE_PARTITIONS = 200  # the most that map tasks write without holding their rows in memory to sort them
SPLIT_BYTES = 32 << 20  # of files, whose rows can take twenty times as much in memory


def _n_bytes(size: str) -> int:
    """A size as Spark's settings give it, such as ``128m`` or ``134217728b``."""
    number, unit = re.fullmatch(r"(\d+)([bkmgtp]?)i?b?", size.strip().lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Read files in small splits, and start shuffles with many partitions, in what is run within the block.

    A task that sorts its rows before an aggregate holds all of them. Adaptive execution joins small
    partitions but never splits those of an aggregate. With a few of them, the memory of a task grows
    with the table; with many, each task gets about the advised size until the table fills them all.
    """
    before = {name: spark.conf.get(name, None) for name in (_INITIAL, _SPLIT)}
    spark.conf.set(_INITIAL, str(max(FINE_PARTITIONS, int(before[_INITIAL] or 0))))
    spark.conf.set(_SPLIT, f"{min(SPLIT_BYTES, _n_bytes(spark.conf.get(_SPLIT)))}b")
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per context).

    Pandas UDFs and grouped-map functions refer to library code; executors
    need not have the package installed, so a zip of it is added with
    ``addPyFile``, which Spark distributes to every executor.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="furlong-lib-")
    zip_path = os.path.join(out_dir, "furlong.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    arc = os.path.join("furlong", os.path.relpath(full, pkg_dir))
                    zf.write(full, arc)
    sc.addPyFile(zip_path)
    _SHIPPED.add(key)
