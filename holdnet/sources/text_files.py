"""Text files that tasks write whole, without their bytes passing through the driver."""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

BUFFER = 1 << 22

# Functions go to the executors with their code, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for target, parts in zip(batch.column("target").to_pylist(), batch.column("parts").to_pylist()):
            store, path = FileSystem.from_uri(target)
            folder, _, name = path.rpartition("/")
            # Readers never see a file that is being written, nor one that a lost task left behind.
            unfinished = f"{folder}/_{name}-{uuid.uuid4().hex}"
            with store.open_output_stream(unfinished, compression=None) as out:
                for part in parts:
                    with store.open_input_stream(FileSystem.from_uri(part)[1], compression=None) as source:
                        while piece := source.read(BUFFER):
                            out.write(piece)
            store.move(unfinished, path)
        yield pa.RecordBatch.from_pydict({"files": [batch.num_rows]})


def join_parts(spark: SparkSession, files: dict[str, list[str]]) -> None:
    """Write each file of ``files`` by joining its parts in order, one task for each file. All are URIs."""
    if files:
        rows = spark.createDataFrame(list(files.items()), "target string, parts array<string>")
        rows.repartition(len(files), "target").mapInArrow(_copy, "files bigint").count()


class Folder:
    """A folder that the library makes, in any store that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self._path = spark, spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._store = self._path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.path = self._store.makeQualified(self._path(path))

    def uri(self, name: str) -> str:
        return self._path(self.path, name).toUri().toASCIIString()

    def parts(self) -> list[str]:
        """The files that Spark wrote here, in order."""
        return [self.uri(name) for name in self.names() if name.startswith("part-")]

    def names(self) -> list[str]:
        return sorted(status.getPath().getName() for status in self._store.listStatus(self.path))

    def remove(self) -> None:
        self._store.delete(self.path, True)


def write_text_files(lines: DataFrame, folder: str, order: list[str]) -> list[str]:
    """Write ``lines (file, line, ...)`` to one text file for each ``file`` in ``folder``.

    Lines come in ``order``. A large file is sorted and written in parts by many tasks;
    one task then joins them, a buffer at a time. Returns the names of the files. A name
    can't be null or empty, or hold a slash or colon.
    """
    spark = lines.sparkSession
    target = Folder(spark, folder)
    written = f"{target.path.toString()}/_parts-{uuid.uuid4().hex}"
    dealt = lines.repartitionByRange("file", *order).sortWithinPartitions("file", *order)
    dealt.select("file", "line").write.partitionBy("file").text(written)
    parts = Folder(spark, written)
    folders = {unquote(name.removeprefix("file=")): name for name in parts.names() if name.startswith("file=")}
    join_parts(spark, {target.uri(name): Folder(spark, f"{written}/{part}").parts() for name, part in folders.items()})
    parts.remove()
    return sorted(folders)
