"""Session helpers: the shared work folder and materialised intermediate tables.

Intermediate tables and job outputs go below the folder the cluster names in
``spark.checkpoint.dir`` (shared storage on a cluster).  Only in local mode,
when the setting is unset, does the library pick a local folder itself.
"""

from __future__ import annotations

import tempfile
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a local one only in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    named = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if named:
        sc.setCheckpointDir(named)
        return sc.getCheckpointDir() or named
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder on shared storage for "
            "intermediate tables and streaming progress"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tabreg-checkpoints-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the checkpoint root."""
    root = checkpoint_root(spark)
    return _join(root, "tabreg", f"{name}-{uuid.uuid4().hex[:12]}")


def _join(*parts: str) -> str:
    head = parts[0].rstrip("/")
    return "/".join([head] + [p.strip("/") for p in parts[1:]])


def table_path(base: str, name: str) -> str:
    return _join(base, name)


def write_table(df: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return the table read back.

    Reading back cuts the lineage: later jobs start from the written files, so a
    lost executor costs a re-read rather than a recomputation of the whole plan.
    """
    out = df if partitions is None else df.repartition(partitions)
    out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table of a few rows that becomes part of the plan.

    From a plain list Spark would start Python tasks to read the rows, which costs more than most joins with them.
    """
    names = [column.split()[0] for column in schema.split(",")]
    columns = zip(*rows) if rows else [()] * len(names)
    return spark.createDataFrame(pa.table({name: pa.array(values) for name, values in zip(names, columns)}), schema)
