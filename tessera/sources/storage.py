"""Run-scoped storage for checkpoints and written intermediate tables.

Intermediate tables are written under the folder named by ``spark.checkpoint.dir``, which on a
cluster must be a shared file system.  Every run gets its own sub-folder, so nothing written by
another run is ever touched.  When the setting is missing and Spark runs in local mode (tests,
a laptop), a fresh temporary folder is created and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_RUN_KEY = "tessera.run.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering a local one only in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="tessera-ckpt-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def run_dir(spark: SparkSession) -> str:
    """Folder owned by this Spark application: ``<checkpoint root>/tessera-<app id>``."""
    existing = spark.conf.get(_RUN_KEY, None)
    if existing:
        return existing
    path = f"{checkpoint_root(spark).rstrip('/')}/tessera-{spark.sparkContext.applicationId}"
    spark.conf.set(_RUN_KEY, path)
    return path


def new_path(spark: SparkSession, name: str) -> str:
    """A path that no earlier write used: ``<run dir>/<name>-<uuid>``."""
    return f"{run_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def write_and_reload(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a fresh run-scoped folder and read it back.

    This cuts the lineage (a recomputation after executor loss restarts from the files) and lets
    later steps of a job reuse the result without recomputing it.  The schema is kept, so that an
    empty table can be read back as well.
    """
    spark = df.sparkSession
    path = new_path(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """``DataFrame.checkpoint`` into the shared checkpoint folder (never a local checkpoint)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def hadoop_fs(spark: SparkSession, path: str):
    """Hadoop FileSystem and Path objects for ``path``."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())
