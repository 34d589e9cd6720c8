"""Session settings the jobs rely on."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings that suit these jobs at any size.  Adaptive execution re-plans
# joins at run time: it broadcasts a side only once its measured size is under
# the threshold, and splits skewed partitions of hot keys (one product holds a
# large share of all lines).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# The JVM interprets generated methods of more bytes than this instead of compiling
# them.  Spark's own limit is far higher, as it suits other JVMs too.
CODE_LIMIT = "spark.sql.codegen.hugeMethodLimit"
COMPILED_BYTES = 8000


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder used to cut lineage, as the cluster configures it.

    The SparkContext picks up ``spark.checkpoint.dir`` at start; a value set on
    the session afterwards is applied here.  Without one the jobs cannot
    materialise intermediate tables safely, so this raises.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def compiled_code(spark: SparkSession) -> Iterator[None]:
    """Steps started here run as code that the JVM compiles: Spark then splits a
    step over many columns into short methods.  The session's own limit is put back."""
    own = spark.conf.get(CODE_LIMIT)
    spark.conf.set(CODE_LIMIT, str(min(int(own), COMPILED_BYTES)))
    try:
        yield
    finally:
        spark.conf.set(CODE_LIMIT, own)


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it
    back, cutting the lineage.

    Unlike ``checkpoint()``, which computes its input a second time to write
    it, this runs the plan exactly once, and later readers get column pruning
    and filter push-down.  Each call writes a new folder, so nothing is
    overwritten; the folder lives as long as the checkpoint folder.  Zstandard
    writes fewer bytes than Parquet's default codec, and wide tables pass here.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/ledgerline-tables/{name}-{uuid.uuid4().hex}"
    spark.sparkContext.setJobDescription(f"materialize {name}")
    try:
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    finally:
        spark.sparkContext.setJobDescription(None)
    return spark.read.schema(df.schema).parquet(path)  # known, so no job has to look it up


def spread(df: DataFrame) -> DataFrame:
    """Give row-by-row cleaning work to every core.

    A large extract usually arrives as many files, and the scan is already
    split across the cluster.  When it arrives in fewer splits than the
    cluster has task slots (one big file written as a single row group),
    redistribute the rows first so the cleaning that follows runs in
    parallel instead of in one task.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df
