"""Reading input and warehouse tables by name with declared schemas."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kessler.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (``<base>/<name>.parquet``)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    The schema binds columns by name, so added columns are ignored and Parquet
    column pruning and filter pushdown still apply to every later projection.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_stored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Rows of a table that a job keeps; none before its first write or if that wrote no rows."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_snapshots(spark: SparkSession, paths: list[str], name: str) -> DataFrame:
    """Read several snapshot folders of one table and union them by column name.

    Folders written at different times may carry different extra columns;
    only the declared columns are kept, matched by name.
    """
    schema = TABLES[name]
    frames = [spark.read.schema(schema).parquet(p) for p in paths]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


class TableSet:
    """The input tables of one folder, read lazily by attribute name."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table folder (or a single Parquet file) as a file stream with its declared schema.

    A single file is streamed through a glob that matches only that file,
    since a file stream watches folders.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    source = path
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        source = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)
