"""A stream of the files that land in a folder, as a Spark data source.

Spark's own file streams skip empty files and names that start with ``_`` or ``.``; this one reads every
file, each once, and gives its name exactly as it is. Contents are digested block by block where they are
read, so a file of any size takes constant memory and no content leaves its task.

New files are found by listing the folder. Every listing that finds some is written to the ``log`` folder
before its rows are read, and the stream's offset is the number of listings, so a restarted stream repeats
a micro-batch with the same files. As in Spark's file streams, names (not contents) pass through the driver.
Files must appear whole, for instance by a rename, and never change.
"""

from __future__ import annotations

import hashlib
import json
import sys
from collections.abc import Iterator

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

READ_BYTES = 1 << 20
TASK_BYTES = 128 << 20
TASK_FILES = 1000


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as a path or URI, and the folder's path there."""
    if "://" in folder:
        return fs.FileSystem.from_uri(folder.rstrip("/"))
    return fs.LocalFileSystem(), folder.removeprefix("file:").rstrip("/")


class LandedFiles(DataSource):
    """``name`` (below the folder), ``length`` and ``content_md5`` of every file that lands in ``path``."""

    @classmethod
    def name(cls) -> str:
        return "landed_files"

    def schema(self) -> str:
        return "name string, length long, content_md5 string"

    def streamReader(self, schema: T.StructType) -> DataSourceStreamReader:
        return LandedFilesReader(self.options["path"], self.options["log"])


class LandedFilesReader(DataSourceStreamReader):
    def __init__(self, folder: str, log: str):
        self.folder = folder
        self.log = log
        self.listings = None
        self.seen = set()

    def _listing(self, number: int) -> list:
        """The ``[name, length]`` pairs that a listing found."""
        files, log = open_folder(self.log)
        with files.open_input_stream(f"{log}/{number}.json") as stream:
            return json.loads(stream.read())

    def _resume(self) -> None:
        """Recalls the files of all earlier listings."""
        files, log = open_folder(self.log)
        files.create_dir(log, recursive=True)
        self.listings = sum(f.path.endswith(".json") for f in files.get_file_info(fs.FileSelector(log)))
        for number in range(1, self.listings + 1):
            self.seen.update(name for name, _ in self._listing(number))

    def initialOffset(self) -> dict:
        return {"listings": 0}

    def latestOffset(self) -> dict:
        if self.listings is None:
            self._resume()
        files, folder = open_folder(self.folder)
        found = files.get_file_info(fs.FileSelector(folder, recursive=True, allow_not_found=True))
        named = ((f.path[len(folder) + 1 :], f.size) for f in found if f.is_file)
        new = sorted(pair for pair in named if pair[0] not in self.seen)
        if new:
            target, log = open_folder(self.log)
            entry = f"{log}/{self.listings + 1}.json"
            with target.open_output_stream(f"{entry}.partial") as stream:
                stream.write(json.dumps(new).encode())
            target.move(f"{entry}.partial", entry)
            self.listings += 1
            self.seen.update(name for name, _ in new)
        return {"listings": self.listings}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        """The files of the listings after ``start`` up to ``end``, in shares of bounded size."""
        shares, size = [[]], 0
        for number in range(start["listings"] + 1, end["listings"] + 1):
            for name, length in self._listing(number):
                if shares[-1] and (size + length > TASK_BYTES or len(shares[-1]) == TASK_FILES):
                    shares.append([])
                    size = 0
                shares[-1].append(name)
                size += length
        return [InputPartition(share) for share in shares]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        files, folder = open_folder(self.folder)
        for name in partition.value:
            digest, length = hashlib.md5(), 0
            with files.open_input_stream(f"{folder}/{name}", compression=None) as stream:
                while block := stream.read(READ_BYTES):
                    digest.update(block)
                    length += len(block)
            yield name, length, digest.hexdigest()


def register_landed_files(spark: SparkSession) -> None:
    """Makes the source known to the session as ``landed_files``.

    The process that plans a Python stream doesn't see the files added to the session, so the source's code is
    sent along with it.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(LandedFiles)
