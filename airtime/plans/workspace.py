"""Where jobs write their tables.

Outputs and lineage cuts go to the shared folder the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting gets a
scratch folder of its own.
"""

from __future__ import annotations

import atexit
import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_ROOT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master without the setting, a scratch folder is created and
    set as the checkpoint folder; on a cluster the setting is required.
    """
    root = spark.conf.get(_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {_ROOT_CONF} to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="airtime-")
    spark.conf.set(_ROOT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Makes ``DataFrame.checkpoint()`` usable: the SparkContext checkpoint
    folder is set from ``spark.checkpoint.dir`` when it is not set yet."""
    root = shared_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)


def output_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable output folder for ``job`` run over the inputs at ``source``:
    rerunning the job over the same inputs writes to the same place."""
    if not re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", source):
        source = os.path.abspath(source)
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{shared_root(spark)}/airtime/{job}/{digest}"


class Steps:
    """Tables that a job stores on the way to its result.

    They can be removed as soon as nothing reads them any more; what is left
    goes when the process ends."""

    def __init__(self) -> None:
        self._stored: dict[str, tuple[SparkSession, str]] = {}

    def written(self, frame: DataFrame, label: str, reader: SparkSession | None = None) -> DataFrame:
        """``frame`` computed once, stored as Parquet in the shared folder and
        read back, by the session ``reader`` if given.  Each label of a job is
        used once.

        Later steps start from the stored rows: nothing is computed twice and
        a lost executor costs no more than its running tasks."""
        spark = frame.sparkSession
        path = f"{shared_root(spark)}/airtime/steps/{uuid.uuid4().hex}/{label}"
        frame.write.parquet(path)
        atexit.register(remove_own, spark, path)
        self._stored[label] = spark, path
        return (reader or spark).read.schema(frame.schema).parquet(path)

    def remove(self, *labels: str) -> None:
        """Removes the named tables, or all of them."""
        for label in labels or list(self._stored):
            remove_own(*self._stored.pop(label))


def written_once(frame: DataFrame, label: str) -> DataFrame:
    """``frame`` stored as a step that stays until the process ends."""
    return Steps().written(frame, label)


def remove_own(spark: SparkSession, path: str) -> None:
    """Removes a folder that this process has written itself."""
    jvm = spark.sparkContext._jvm
    if jvm is not None:
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
