"""Session helpers: the shared work folder and a case-sensitive reader session."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

#: Tasks of a job that lists files, for each core of the cluster.
LISTING_TASKS_PER_CORE = 2

_READERS: WeakKeyDictionary[SparkSession, SparkSession] = WeakKeyDictionary()


def work_root(spark: SparkSession) -> str:
    """Shared folder for files this library writes on its own account.

    It is the cluster's ``spark.checkpoint.dir``, so every executor can reach it.
    Machine-local temporary folders are never used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; lakeload needs a shared folder for the files it writes"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the work root for one run."""
    return f"{work_root(spark)}/lakeload/{label}-{uuid.uuid4().hex[:12]}"


def reader_session(spark: SparkSession) -> SparkSession:
    """A child session that resolves names case-sensitively.

    Landed JSON may spell one field as ``action`` and ``Action``. With the default
    case-insensitive resolution Spark folds both into one column and loses the values
    of one spelling, so batches are read here and the spellings merged explicitly.
    The child shares the SparkContext and the catalog with ``spark``.

    A batch may have many thousands of small files. Spark lists them in a job that by
    default has a task for each file, which takes far longer than reading them and sends
    the driver a few KB for each; here every core lists many files in each task. Opening a
    file counts as little as reading 256 KB, so that a task reads many of them as well.
    """
    reader = _READERS.get(spark)
    if reader is None:
        reader = spark.newSession()
        reader.conf.set("spark.sql.caseSensitive", "true")
        reader.conf.set("spark.sql.session.timeZone", "UTC")
        reader.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism))
        reader.conf.set("spark.sql.files.openCostInBytes", str(1 << 18))
        _READERS[spark] = reader
    return reader
