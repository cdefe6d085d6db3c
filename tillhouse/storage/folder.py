"""Storage for small JSON records on HDFS, an object store or the local disk."""

import json
import uuid
from bisect import bisect_left

from pyspark.sql import SparkSession


class RecordExistsError(RuntimeError):
    """Raised when another run has already written the record."""


class Folder:
    """A folder accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        fs, path = self._locate()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def records(self) -> list[str]:
        """Return the sorted names of the JSON records, without the extension."""
        return [
            name.removesuffix(".json")
            for name in self.names()
            if name.endswith(".json")
        ]

    def has_record(self, name: str) -> bool:
        fs, path = (self / f"{name}.json")._locate()
        return fs.exists(path)

    def read_record(self, name: str) -> dict:
        fs, path = (self / f"{name}.json")._locate()
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_record(self, name: str, content: dict) -> None:
        """Write a record atomically, never overwriting an existing one."""
        fs, path = (self / f"{name}.json")._locate()
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self.write_file(temp_name, json.dumps(content, default=str).encode())
        _, temp_path = (self / temp_name)._locate()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise RecordExistsError(
                f"{self.path}/{name}.json was written by another run"
            )

    def write_file(self, name: str, content: bytes) -> None:
        """Write a small file, which must not exist yet."""
        fs, path = (self / name)._locate()
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: "Folder") -> None:
        """Rename this folder to ``target``, which must not exist yet."""
        (fs, source_path), (_, target_path) = self._locate(), target._locate()
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(source_path, target_path):
            raise OSError(f"{self.path} could not be renamed to {target.path}")

    def new_temporary(self, label: str) -> "Folder":
        """Create a uniquely named subfolder that is deleted when the Spark application exits."""
        temp_folder = self / f"{label}-{uuid.uuid4().hex}"
        fs, path = temp_folder._locate()
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return temp_folder

    def _locate(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class RecordLog:
    """An append-only log numbered consecutively from 1, e.g. of table versions or job runs."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def last_number(self) -> int:
        """Return the last record number, or 0 if empty. Binary search avoids a full listing."""
        upper_bound = 1
        while not self._lacks(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=self._lacks
        )

    def read(self, number: int) -> dict:
        return self._folder.read_record(f"{number:08d}")

    def write(self, number: int, content: dict) -> None:
        self._folder.write_record(f"{number:08d}", content)

    def _lacks(self, number: int) -> bool:
        return not self._folder.has_record(f"{number:08d}")
