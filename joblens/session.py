"""Session helpers: shared work folders and recommended settings.

Jobs that must write intermediate or final tables (maps, rejects, sorted
output) put them under the cluster's shared checkpoint folder, read from the
session (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``). Only a
caller that owns the session, such as a test, sets that folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings a job-log session should run with; callers creating their own
# session may pass these to the builder.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises when none is set."""
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            sc.setCheckpointDir(path)
            path = sc.getCheckpointDir()
    if not path and sc.master.startswith("local"):
        # A single-machine session has no cluster folder to share; a private
        # temporary folder is as durable as the session itself.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a shared folder "
            "(or call SparkContext.setCheckpointDir) before running this job"
        )
    return path.rstrip("/")


@contextmanager
def small_methods(spark: SparkSession) -> Iterator[None]:
    """Run the actions inside with generated code that Java compiles.

    A projection of many parsed columns becomes one method of more than 8,000
    bytes, which Java only interprets. With this limit Spark splits it instead.
    """
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, 8000)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made with :func:`work_path` in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def replace_file(spark: SparkSession, new: str, old: str) -> None:
    """Move a file onto another path, in one step where the file system can: readers see the old file or the new one."""
    fs = spark._jvm.org.apache.hadoop.fs
    overwrite = spark.sparkContext._gateway.new_array(getattr(fs, "Options$Rename"), 1)
    overwrite[0] = getattr(fs, "Options$Rename").OVERWRITE
    fs.FileContext.getFileContext(fs.Path(old).toUri(), spark._jsc.hadoopConfiguration()).rename(fs.Path(new), fs.Path(old), overwrite)


def files_in(spark: SparkSession, folder: str) -> list[str]:
    """Paths of what lies directly in a folder, hidden entries left out."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    return sorted(f.getPath().toString() for f in found if f.getPath().getName()[0] not in "._")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared checkpoint folder for one output."""
    return f"{checkpoint_dir(spark)}/joblens/{name}-{uuid.uuid4().hex[:12]}"
