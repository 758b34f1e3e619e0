"""Stored tables that are replaced as a whole, alone or several at once."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _folder(spark: SparkSession, path: str):
    """A Hadoop path and its file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def newest_version(spark: SparkSession, table: str) -> int:
    """Number of a table's newest finished version; 0 before the first."""
    fs, finished = _folder(spark, f"{table}/version-*/_SUCCESS")
    return max((int(f.getPath().getParent().getName().split("-")[1]) for f in fs.globStatus(finished) or []), default=0)


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    """A table's newest finished version; None before the first."""
    newest = newest_version(spark, table)
    return spark.read.parquet(f"{table}/version-{newest}") if newest else None


def replace(df: DataFrame, table: str, written: list[str]) -> None:
    """Write a table's next version, so that a stop halfway leaves the last one whole.

    ``written`` lists the versions of this run. Its last two stay, for readers that
    have just opened the one before; older ones of this run are removed.
    """
    path = f"{table}/version-{newest_version(df.sparkSession, table) + 1}"
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    written.append(path)
    if len(written) > 2:
        fs, old = _folder(df.sparkSession, written.pop(0))
        fs.delete(old, True)


class TableStore:
    """Tables under one folder that change together.

    Every write goes to a new folder, and a small catalogue names the folders that make up
    each table. :meth:`commit` replaces the catalogue in one step, so readers find all
    tables as one run left them, however far a later run came before it stopped. The next
    run starts from there and needs no repair. Within a run, :meth:`read` sees what the
    run itself has written. One run at a time may write.

    Folders that no catalogue names any more are left for the storage's clean-up rules.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._tables: dict[str, tuple[str, list[str]]] = {}
        self.state: str | None = None
        current = read_current(spark, f"{self.root}/catalogue")
        for r in current.collect() if current is not None else []:
            self._tables[r.table_name] = (r.schema, list(r.folders))
            self.state = r.state

    def exists(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str) -> DataFrame:
        fields, folders = self._tables[name]
        schema = T.StructType.fromJson(json.loads(fields))
        if not folders:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema)
        if "/" in folders[0]:
            reader = reader.option("basePath", self._path(name))
        return reader.parquet(*[f"{self._path(name)}/{f}" for f in folders]).select(schema.names)

    def write(self, name: str, df: DataFrame, by: str | None = None) -> None:
        """Replace a table, stored in a folder for each value of ``by`` if that is given."""
        self._tables[name] = (df.schema.json(), self._written(name, df, by))

    def parts(self, name: str) -> list[str]:
        """The values that a table has a folder for, as text in order; none before its first write."""
        return sorted(f.split("=")[-1] for f in self._tables.get(name, ("", []))[1])

    def replace_parts(self, name: str, df: DataFrame, by: str, emptied: Iterable = ()) -> None:
        """Replace those parts of a table that ``df`` has rows for; other folders stay as they are.

        Parts for the values in ``emptied`` go even if ``df`` has no rows for them. A missing
        table is created.
        """
        fields, folders = self._tables.get(name, (df.schema.json(), []))
        new = self._written(name, df, by)
        replaced = {f.split("/")[1] for f in new} | {f"{by}={value}" for value in emptied}
        self._tables[name] = (fields, [f for f in folders if f.split("/")[1] not in replaced] + new)

    def commit(self, state: str | None = None) -> None:
        """Show readers everything written since the last commit. ``state`` may say what it stands for."""
        rows = [(name, fields, folders, state) for name, (fields, folders) in self._tables.items()]
        catalogue = self.spark.createDataFrame(rows, "table_name string, schema string, folders array<string>, state string")
        replace(catalogue.coalesce(1), f"{self.root}/catalogue", [])
        self.state = state

    def stored_bytes(self, name: str) -> int:
        """Size of a table's files, also of one without rows."""
        total = 0
        for f in self._tables[name][1]:
            fs, path = _folder(self.spark, f"{self._path(name)}/{f}")
            total += fs.getContentSummary(path).getLength()
        return total

    def _path(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def _written(self, name: str, df: DataFrame, by: str | None) -> list[str]:
        folder = f"write={uuid.uuid4().hex}x"
        path = f"{self._path(name)}/{folder}"
        writer = df.write.option("compression", "zstd")
        (writer.partitionBy(by) if by else writer).parquet(path)
        if not by:
            return [folder]
        fs, written = _folder(self.spark, path)
        return [f"{folder}/{s.getPath().getName()}" for s in fs.listStatus(written) if s.isDirectory()]
