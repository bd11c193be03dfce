"""Session-level helpers: the shared work folder and lineage cuts.

Jobs that write (exports, staged tables, stream checkpoints) put their output
under the folder the cluster names in ``spark.checkpoint.dir``. It is read
from the session; only a local-mode session without one gets a fresh folder
of its own, so tests and laptops work without configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"
#: Tables that this process wrote to cut lineage.
_CUTS: list[str] = []


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output."""
    root = spark.conf.get(_CONF_KEY, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"{_CONF_KEY} is not set; a cluster job needs a shared folder for its output"
            )
        root = tempfile.mkdtemp(prefix="logtide-")
        spark.conf.set(_CONF_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """The path of a new, uniquely named folder under the shared root for one job run.

    Whoever writes there creates it, so that the path may lie in any file system.
    """
    return f"{checkpoint_root(spark)}/logtide/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a Parquet table in the shared folder and read it back.

    The table survives executor loss like a checkpoint, but ``df`` is
    computed once: a reliable RDD checkpoint of an uncached plan runs it a
    second time to write the checkpoint files. Readers also get column
    pruning and filter pushdown on the materialized rows.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "cut")
    _CUTS.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


def delete_cuts(spark: SparkSession) -> None:
    """Delete the tables that :func:`cut_lineage` wrote in this process.

    For jobs that have written their results: DataFrames that still read those tables fail afterwards.
    """
    while _CUTS:
        place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_CUTS.pop())
        place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)
