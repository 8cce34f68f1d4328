"""Access to directories and small metadata files on any Hadoop-compatible file system."""

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def holds(self, pattern: str) -> bool:
        """Return whether any path in this directory matches the glob pattern."""
        file_system, path = (self / pattern)._resolve()
        return bool(file_system.globStatus(path))

    def address(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def read_json(self) -> dict | None:
        """Read a small JSON file, or return None if it does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return None
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, content: dict) -> None:
        """Serialize `content` as JSON and write it atomically using `write`."""
        self.write(json.dumps(content).encode())

    def write(self, content: bytes) -> None:
        """Atomically create or overwrite a small file, so readers never see a partial write."""
        file_system, path = self._resolve()
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if file_system.getUri().getScheme() == "file" and file_system.rename(
            temp_path, path
        ):
            return
        rename_enum = self._hadoop("Options$Rename")
        rename_options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE
        file_context = self._hadoop("FileContext").getFileContext(
            file_system.getUri(), file_system.getConf()
        )
        file_context.rename(temp_path, path, rename_options)

    def _hadoop(self, name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")

    def _resolve(self):
        path = self._hadoop("Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
