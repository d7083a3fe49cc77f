"""Session defaults and shared storage locations."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew
# splitting, Arrow for the few Python stages, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "docstream", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or stage files write below it, so every
    executor can read what another wrote and lost executors can be replaced.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = _local_fallback(spark)
    return root.rstrip("/")


def _local_fallback(spark: SparkSession) -> str:
    """A folder for single-machine sessions (``local[...]`` master) without a checkpoint folder.

    On a cluster there is no safe default: executors need a shared folder.
    """
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    import tempfile
    folder = tempfile.mkdtemp(prefix="docstream-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()


def shared_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below :func:`shared_root`."""
    return posixpath.join(shared_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def has_checkpoint_dir(spark: SparkSession) -> bool:
    return bool(spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir())


def cut_lineage(df):
    """Materialise ``df`` to the shared checkpoint folder and cut its lineage.

    Iterative jobs call this each round so plans do not grow and earlier rounds
    are not recomputed.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))
    return df.checkpoint(eager=True)


_SHIPPED_FLAG = "spark.docstream.pyfilesShipped"


def ship_package(spark: SparkSession) -> None:
    """Make ``docstream`` importable in the Python workers of this session.

    Python stages (Arrow maps, the file stream source) pickle library functions by reference, so workers must import the
    package. The package is zipped once per session and added with
    ``addPyFile``, which distributes it like ``--py-files``.
    """
    if spark.conf.get(_SHIPPED_FLAG, "false") == "true":
        return
    import os
    import tempfile
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="docstream-pyfiles-"), "docstream.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_FLAG, "true")
