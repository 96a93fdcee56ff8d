"""A folder of CSV files as separate tables, addressed by file name.

Only the folder itself is listed (not sub-folders).  Each non-empty regular
file whose name ends in '.csv' (case-sensitive) and does not start with '_'
or '.' becomes its own table, keyed by the name without '.csv'; other
files are skipped and tables are never unioned.  Listing reads file metadata
only; each table is then a lazy CSV scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimflow.sources.csv_files import read_csv


def list_csv_files(spark: SparkSession, directory: str) -> dict[str, str]:
    """``{table name: path}`` for the CSV files directly in ``directory``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(directory)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        raise FileNotFoundError(directory)
    found = {}
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if (
            status.isFile()
            and name.endswith(".csv")
            and not name.startswith(("_", "."))
            and status.getLen() > 0
        ):
            found[name[: -len(".csv")]] = status.getPath().toString()
    return dict(sorted(found.items()))


def csv_tables(
    spark: SparkSession,
    directory: str,
    schemas: dict[str, StructType | str] | None = None,
    **options: str,
) -> dict[str, DataFrame]:
    """One DataFrame per CSV file; types are inferred unless a schema is given
    for that table name (inference turns '01234' into 1234)."""
    schemas = schemas or {}
    return {
        name: read_csv(spark, path, schemas.get(name), multiLine="true", **options)
        for name, path in list_csv_files(spark, directory).items()
    }
