"""Read the project's tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimflow.session import join_path

CLAIMS = "insurance_claim"
AGENTS = "agent"
VENDORS = "repair_vendor"
INVESTIGATIONS = "claim_investigation"
LANDING = "landing_file"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table, addressed by name (``<tables_dir>/<name>.parquet``)."""
    return spark.read.parquet(join_path(tables_dir, f"{name}.parquet"))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in any file system that Spark reads."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(location) and files.getFileStatus(location).isDirectory()


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in names}
