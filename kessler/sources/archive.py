"""Raw archive of payload bytes and bronze table writers.

Archive files are written by the executors themselves, one gzip file per
payload, through ``pyarrow.fs`` so the root may be any file system Arrow
supports (local, HDFS, object stores). Each file is written under a temporary
name and renamed into place, so a retried task leaves either the old or the
new, identical, file.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("archive_path", T.StringType()),
        T.StructField("sha256", T.StringType()),
        T.StructField("bytes", T.LongType()),
    ]
)


def _writer(root: str):
    def write(batches):
        import gzip
        import posixpath

        import pyarrow.fs as pafs

        fs, base = pafs.FileSystem.from_uri(root)
        for batch in batches:
            paths = batch.column("archive_path").to_pylist()
            contents = batch.column("content").to_pylist()
            for rel, data in zip(paths, contents):
                target = posixpath.join(base, rel)
                fs.create_dir(posixpath.dirname(target), recursive=True)
                tmp = f"{target}.tmp-{uuid.uuid4().hex}"
                with fs.open_output_stream(tmp) as out:
                    out.write(gzip.compress(data or b"", mtime=0))
                fs.move(tmp, target)
            yield pa.RecordBatch.from_arrays(
                [batch.column(n) for n in ARCHIVE_SCHEMA.fieldNames()], names=ARCHIVE_SCHEMA.fieldNames()
            )

    return write


def write_archive(paths: DataFrame, root: str) -> DataFrame:
    """Store ``content`` gzip-compressed at ``root/archive_path`` for each row.

    ``paths`` has ``payload_id, archive_path, sha256, bytes, content``. The
    result (without content) is lazy; write it, for example as the archive
    manifest, to run the copy.
    """
    return paths.mapInArrow(_writer(root), ARCHIVE_SCHEMA)


def append_bronze(rows: DataFrame, path: str) -> None:
    """Append rows to a bronze table partitioned by UTC snapshot day (zstd Parquet)."""
    (
        rows.write.mode("append")
        .partitionBy("snapshot_date")
        .option("compression", "zstd")
        .parquet(path)
    )
