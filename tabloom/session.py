"""Where jobs keep intermediate and output data.

Jobs write to the shared folder named by the session's `spark.checkpoint.dir`, so that every
executor can read what another wrote and a lost executor costs only recomputation. There is
no local fallback: a folder on one machine is invisible to the others.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error tells how to name one if it has none."""
    path = spark.conf.get(_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError(
            f"this job writes intermediate tables: set {_CONF} to a folder that every executor can reach "
            "when building the session (a local folder will do for a local master)"
        )
    return path.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused location under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/tabloom/{name}-{uuid.uuid4().hex[:12]}"


def version_of(spark: SparkSession, path: str) -> str:
    """A checksum of the names, lengths and times of the files at `path`, new whenever they change."""
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    listed = root.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(root, True)
    files = []
    while listed.hasNext():
        file = listed.next()
        files.append(f"{file.getPath().toUri().getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(files)).encode()).hexdigest()[:16]


def written_once(spark: SparkSession, name: str, source: str, write: Callable[[str], None]) -> str:
    """The folder of what `write` derives from the table at `source`, written unless it already is.

    The folder belongs to one version of the source's files and lies in the shared folder, so later
    jobs and sessions read the same rows. `write` gets a fresh folder, which is renamed when it is
    complete: an interrupted run leaves nothing that looks finished.
    """
    final = f"{shared_dir(spark)}/tabloom/once/{name}-{version_of(spark, source)}"
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(final).getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path(final)):
        fresh = new_output_dir(spark, name)
        with compiled_in_parts(spark):
            write(fresh)
        files.mkdirs(path(final).getParent())
        if not files.exists(path(final)):
            files.rename(path(fresh), path(final))
    return final


@contextmanager
def compiled_in_parts(spark: SparkSession) -> Iterator[None]:
    """For jobs that run inside it and compute dozens of columns at once.

    Spark puts the whole row into one method, and the JVM only interprets methods beyond 8000 bytes.
    Within that limit it takes several shorter ones. The session's setting is restored afterwards.
    """
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, "8000")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def checkpointed(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write `df` as a Parquet table in the shared folder and return it read back.

    For a result that later steps read several times: the source is scanned once, the
    lineage is cut, and a lost executor re-reads the table instead of recomputing from the
    source. Parquet is written in one job and read column by column.
    """
    return Stages(df.sparkSession, name).write(df, "table")


class Stages:
    """The stage tables of one run of a job, each written once and dropped when superseded.

    `write` stores a DataFrame as Parquet in a fresh folder of the shared checkpoint folder
    and returns it read back; `drop` deletes the folder of a table this object wrote, once no
    later step reads it. Tables that the job's result reads stay.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = new_output_dir(spark, name)
        self._written: dict[int, tuple[DataFrame, str]] = {}

    def write(self, df: DataFrame, step: str) -> DataFrame:
        path = f"{self.root}/{len(self._written)}-{step}"
        df.write.parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        self._written[id(out)] = (out, path)
        return out

    def drop(self, *tables: DataFrame) -> None:
        """Delete the folders of tables returned by `write`; others are left alone."""
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for table in tables:
            _, path = self._written.get(id(table), (None, None))
            if path:
                target = jvm.org.apache.hadoop.fs.Path(path)
                target.getFileSystem(conf).delete(target, True)
                self._written[id(table)] = (table, "")

    def drop_all_but(self, *kept: DataFrame) -> None:
        """Delete every table written so far that isn't among `kept`."""
        self.drop(*[table for table, path in list(self._written.values()) if path and all(table is not k for k in kept)])
