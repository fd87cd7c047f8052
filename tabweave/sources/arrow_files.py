"""Arrow IPC (Feather v2) folders written and read in parallel by Spark tasks.

Each task writes its partition as one IPC file named after the partition
(so a retried task overwrites its own file), and reading turns every file of
a folder into Arrow record batches inside ``mapInArrow``; no file passes
through the driver.
"""

from __future__ import annotations

import math

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.ipc as ipc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs_and_path(uri: str):
    if "://" not in uri and not uri.startswith("file:"):
        return pafs.LocalFileSystem(), uri
    return pafs.FileSystem.from_uri(uri)


def write_ipc_folder(df: DataFrame, folder: str, rows_per_file: int = 10_000) -> int:
    """Write ``df`` as IPC files of about ``rows_per_file`` rows; returns the file count."""
    n = df.count()
    parts = max(1, math.ceil(n / rows_per_file))
    schema = df.schema

    def write_part(batches):
        from pyspark import TaskContext
        fs, base = _fs_and_path(folder)
        fs.create_dir(base, recursive=True)
        pid = TaskContext.get().partitionId()
        path = f"{base}/part-{pid:05d}.arrow"
        writer, rows = None, 0
        with fs.open_output_stream(path) as sink:
            for b in batches:
                if writer is None:
                    writer = ipc.new_file(sink, b.schema)
                writer.write_batch(b)
                rows += b.num_rows
            if writer is not None:
                writer.close()
        if writer is None:
            fs.delete_file(path)
        yield pa.RecordBatch.from_pydict({"path": [path], "rows": [rows]})

    written = (df.repartition(parts).mapInArrow(write_part, "path string, rows long")
               .where(F.col("rows") > 0).collect())
    del schema
    return len(written)


def read_ipc_folder(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read every IPC file of ``folder`` in parallel into one table with ``schema``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.arrow").load(folder)

    def read_files(batches):
        for b in batches:
            for content in b.column("content").to_pylist():
                reader = ipc.open_file(pa.BufferReader(content))
                for i in range(reader.num_record_batches):
                    yield reader.get_batch(i)

    return files.select("content").mapInArrow(read_files, schema)
