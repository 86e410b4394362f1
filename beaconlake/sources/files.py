"""File system operations that Spark's readers and writers don't provide, for any Hadoop-compatible store."""

import uuid

from pyspark.sql import SparkSession


class StorePath:
    """A file or directory on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark, self._location = spark, location
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._store = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._store.exists(self._path)

    def is_file(self) -> bool:
        return self._store.isFile(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._store.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the names of this directory's entries, or an empty list if it doesn't exist."""
        entries = self._store.listStatus(self._path) if self.exists() else []
        return [entry.getPath().getName() for entry in entries]

    def size_bytes(self) -> int:
        """Return the size of this file, or the total size of all files under this directory."""
        return self._store.getContentSummary(self._path).getLength()

    def data_file_sizes(self) -> list[int]:
        """Return the size of each file in this directory, excluding the hidden files that Spark's readers skip."""
        entries = self._store.listStatus(self._path)
        return [
            entry.getLen()
            for entry in entries
            if not entry.getPath().getName().startswith(("_", "."))
        ]

    def read_text(self) -> str:
        stream = self._store.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def make_folder(self) -> None:
        self._store.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty file and any missing parent directories."""
        self._store.create(self._path).close()

    def write_once(self, text: str) -> None:
        """Create this file atomically by writing and renaming a temporary file. Fails if it already exists."""
        temp_path = StorePath(self._spark, f"{self._location}.{uuid.uuid4().hex}")
        stream = self._store.create(temp_path._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.move_to(self)

    def move_to(self, target: "StorePath") -> None:
        """Rename this file or directory to ``target``, which must not already exist."""
        if target.exists() or not self._store.rename(self._path, target._path):
            raise FileExistsError(f"someone else has written {target.uri()}")
