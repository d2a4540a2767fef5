"""A Spark data source for Arrow IPC (Feather v2) files.

``spark.read.format("arrow_ipc").schema(s).load(folder)`` reads every
``*.arrow`` / ``*.feather`` / ``*.ipc`` file under ``folder`` in parallel: one
input partition per contiguous range of record batches of a file, so large
files split across tasks. Each task opens only its own file and hands Spark
Arrow record batches directly, without per-row conversion. Files are listed
and opened through ``pyarrow.fs``, so any file system pyarrow supports works.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

SUFFIXES = (".arrow", ".feather", ".ipc")
BATCHES_PER_PARTITION = 16


@dataclass
class IpcSlice(InputPartition):
    path: str
    first: int
    stop: int


def _fs(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


class ArrowIpcReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.path = options["path"]
        self.per_partition = int(options.get("batchesPerPartition", BATCHES_PER_PARTITION))
        self.schema = schema

    def partitions(self):
        import pyarrow.ipc as ipc
        from pyarrow import fs

        filesystem, root = _fs(self.path)
        info = filesystem.get_file_info(root)
        if info.type == fs.FileType.File:
            files = [root]
        else:
            listing = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            files = sorted(f.path for f in listing if f.type == fs.FileType.File and f.path.endswith(SUFFIXES))
        out = []
        for f in files:
            with filesystem.open_input_file(f) as handle:
                n = ipc.open_file(handle).num_record_batches
            for first in range(0, max(n, 1), self.per_partition):
                out.append(IpcSlice(f, first, min(n, first + self.per_partition)))
        return out

    def read(self, partition: IpcSlice):
        import pyarrow as pa
        import pyarrow.ipc as ipc

        filesystem, _ = _fs(self.path)
        names = [f.name for f in self.schema.fields]
        with filesystem.open_input_file(partition.path) as handle:
            reader = ipc.open_file(handle)
            for i in range(partition.first, partition.stop):
                batch = reader.get_batch(i)
                yield pa.RecordBatch.from_arrays([batch.column(n) for n in names], names=names)


class ArrowIpcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "arrow_ipc"

    def schema(self):
        raise ValueError("the arrow_ipc source needs a declared schema: spark.read.schema(...)")

    def reader(self, schema: StructType) -> ArrowIpcReader:
        return ArrowIpcReader(self.options, schema)


def register(spark) -> None:
    """Register the source. Its classes are shipped to the Python workers by
    value, so executors need no installed copy of this package to read."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(ArrowIpcDataSource)


def read_arrow_ipc(spark, path: str, schema: StructType):
    register(spark)
    return spark.read.format("arrow_ipc").schema(schema).load(path)
