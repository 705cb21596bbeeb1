"""Session settings and the shared working folder.

Jobs never pick a machine-local folder for intermediate data: they read the
cluster's ``spark.checkpoint.dir`` from the session and create their own,
uniquely named sub-folders beneath it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the library relies on.  ANSI mode stays on: divisions go through
# try_divide and text-to-number through try_cast, so bad input becomes NULL
# instead of an exception, and real bugs still fail loudly.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Partition folder names are codes ("01001", "us"), never numbers.
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "areastats",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir`` (or, when
    that is unset, the folder given to ``SparkContext.setCheckpointDir``).

    The session's Spark context is given the same folder for
    ``DataFrame.checkpoint()``.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        spark.sparkContext.setCheckpointDir(path)
        return path.rstrip("/")
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach (for example an object-store prefix)")
    # getCheckpointDir returns a per-application sub-folder of the one set
    return path.rstrip("/")


_made: set[str] = set()


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder."""
    folder = f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    _made.add(folder)
    return folder


def remove_work_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that :func:`new_work_folder` gave out in this process."""
    if folder not in _made:
        raise ValueError(f"{folder} was not made by this process")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    _made.remove(folder)
