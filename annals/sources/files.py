"""File operations missing from the DataFrame API, for any file system that Spark can write to."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = self._java("org.apache.hadoop.fs.Path")
        self._fs = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    def _at(self, name: str):
        return self._hadoop_path(self.child(name))

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def uri(self, name: str = "") -> str:
        """Return the fully qualified URI, falling back to the session's default file system."""
        return self._fs.makeQualified(self._at(name)).toUri().toString()

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of all files under ``name``."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return self._java("org.apache.commons.io.IOUtils").toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.pending")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._at(name)):
            raise FileExistsError(self.child(name))

    def rename(self, name: str, new_name: str) -> None:
        if not self._fs.rename(self._at(name), self._at(new_name)):
            raise OSError(f"cannot rename {self.child(name)} to {new_name}")


class NewFolder(Folder):
    """A uniquely named folder. This is the only kind of folder that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def remove(self, name: str = "") -> None:
        self._fs.delete(self._at(name), True)
        self._fs.cancelDeleteOnExit(self._at(name))


class TemporaryFolder(NewFolder):
    """A new folder that is deleted when the Spark application exits, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent, prefix)
        self._fs.mkdirs(self._at(""))
        self._fs.deleteOnExit(self._at(""))
