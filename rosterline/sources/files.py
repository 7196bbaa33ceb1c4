"""Read and write small control files on any Hadoop file system available to the session."""

import json
from contextlib import closing
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A path on the shared file system, for state files, manifests and log events.

    Writes are atomic: content goes to a hidden temporary file, which is then renamed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._settings = spark._jsc.hadoopConfiguration()
        self._path = self._hadoop("Path")(self.path)
        self._fs = self._path.getFileSystem(self._settings)

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths under this directory that match a glob pattern."""
        statuses = self._fs.globStatus((self / pattern)._path) or []
        return sorted(status.getPath().toString() for status in statuses)

    def read_json(self) -> Any:
        """Return the parsed JSON, or None if the file does not exist."""
        if not self.exists():
            return None
        with closing(self._fs.open(self._path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def write_json(self, value: Any) -> None:
        """Write a value as JSON, overwriting the file if it exists."""
        temp_path = self._draft(json.dumps(value, indent=2, default=str).encode())
        rename_enum = self._hadoop("Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop("FileContext").getFileContext(
            self._fs.getUri(), self._settings
        )
        context.rename(temp_path, self._path, options)

    def create(self, content: bytes) -> None:
        """Create the file. Raises FileExistsError if it already exists."""
        if self.exists() or not self._fs.rename(self._draft(content), self._path):
            raise FileExistsError(self.path)

    def new_folder(self, prefix: str) -> "NewFolder":
        """Create an empty subdirectory with a unique name."""
        return NewFolder(self, prefix)

    def _draft(self, content: bytes) -> Any:
        temp_path = self._hadoop("Path")(
            self._path.getParent(), f".{uuid4().hex}.draft"
        )
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(content)
        return temp_path

    def _hadoop(self, name: str) -> Any:
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")


class NewFolder(Location):
    """A directory created by this process. Only these locations support deletion."""

    def __init__(self, parent: Location, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
