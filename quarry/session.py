"""Session helpers: the shared work folder that jobs write to.

Jobs that cut lineage or write intermediate tables use the folder named by
``spark.checkpoint.dir``. On a cluster that setting must point at shared
storage; only a local session without it gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one up for local runs."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-checkpoint-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the checkpoint folder for one job run."""
    return f"{checkpoint_dir(spark).rstrip('/')}/quarry-work/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str | None = None, name: str = "table") -> DataFrame:
    """Write ``df`` as Parquet and return it read back, cutting its lineage.

    Unlike ``DataFrame.checkpoint()``, which computes its input once for the
    action and again to write the files, this computes it once. Without
    ``path`` the table goes to a fresh folder under the checkpoint folder.
    """
    spark = df.sparkSession
    target = path or scratch_path(spark, name)
    df.write.mode("overwrite").parquet(target)
    written = spark.read.parquet(target)
    if path is None:
        _OWN_TABLES[id(written)] = (written, target)
    return written


#: Tables that this process wrote to folders of its own making and has not discarded, by the identity of their DataFrame.
_OWN_TABLES: dict[int, tuple[DataFrame, str]] = {}


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`materialize` wrote to a fresh folder, after everything that reads them was written."""
    for table in tables:
        _, path = _OWN_TABLES.pop(id(table), (None, None))
        if path is not None:
            spark = table.sparkSession
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)
