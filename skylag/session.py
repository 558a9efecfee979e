"""Session helpers: sensible defaults and the shared work folder.

Large jobs cut lineage by writing to the shared folder named in
``spark.checkpoint.dir``; this module reads that setting from the session and
only falls back to a local folder when none is configured (tests, laptops).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "skylag", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    ``master`` and ``shuffle_partitions`` are only set when given, so under
    ``spark-submit`` the cluster's own settings stay in force.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder; without one, a local session gets a temporary folder.

    On a cluster executors could not reach such a folder, so the setting is required there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("skylag.work.dir", None)
    if not configured:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="skylag-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


# Output locations this process created; only these may be replaced or deleted.
_OWNED: set[str] = set()


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _key(path: str) -> str:
    return path.rstrip("/").removeprefix("file:")


def claim_output(spark: SparkSession, path: str) -> str:
    """Allow ``path`` to be overwritten only if this run created it.

    A new location is claimed; one that already holds data written by
    someone else is refused, so jobs never delete data they did not make.
    """
    key = _key(path)
    if key in _OWNED or any(key.startswith(owned + "/") for owned in _OWNED):
        return path
    if _exists(spark, path):
        raise FileExistsError(f"{path} holds data this run did not write; choose a new path")
    _OWNED.add(key)
    return path


def owns(path: str) -> bool:
    key = _key(path)
    return key in _OWNED or any(key.startswith(owned + "/") for owned in _OWNED)


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for tables a job writes, under the shared work root.

    The root is ``skylag.work.dir`` when set, else the checkpoint folder, so a
    cluster writes to shared storage and never to an executor's local disk.
    """
    root = spark.conf.get("skylag.work.dir", None) or ensure_checkpoint_dir(spark)
    path = f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
    _OWNED.add(_key(path))
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the reliable checkpoint folder and return it.

    Used for small intermediate results (vocabularies, offsets) whose
    recomputation would be costly or non-repeatable after an executor loss.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
