"""Session helpers shared by the jobs.

Jobs interpret every timestamp in UTC, so each job pins the session time zone.
Jobs that write intermediate or output tables default to a fresh folder under
the cluster's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Make calendar functions (dates, months, parsing) work in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Raises if no checkpoint folder is configured: jobs must not fall back to a
    machine-local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir or pass an explicit path"
        )
    return configured.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder, one per call."""
    return f"{shared_dir(spark)}/claimflow/{purpose}/{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_for_now(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``stored``, for data that must not stay: its new folder is removed at the end of the block."""
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        location = spark._jvm.org.apache.hadoop.fs.Path(path)
        location.getFileSystem(spark._jsc.hadoopConfiguration()).delete(location, True)


def join_path(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])
