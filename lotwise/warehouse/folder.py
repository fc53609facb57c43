"""A minimal Hadoop FileSystem wrapper. Table data is only read and written through Spark."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._to_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._to_path(path)
        self._fs = self._root.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._fs.exists(self._root)

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry called ``name``."""
        return self._fs.exists(self._to_path(self._root, name))

    def names(self) -> list[str]:
        """Return the sorted entry names, fetching the listing from the JVM as a single string."""
        statuses = self._fs.listStatus(self._root) if self.exists() else []
        if not len(statuses):
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return sorted(
            f",{listing[1:-1]}".split(f",{paths[0].getParent().toString()}/")[1:]
        )

    def take_in(self, source: str) -> None:
        """Move a fully written directory into this one so that its files appear atomically."""
        source_path = self._to_path(source)
        self._fs.mkdirs(self._root)
        if not self._fs.rename(
            source_path, self._to_path(self._root, source_path.getName())
        ):
            raise OSError(f"cannot move {source} into {self._root.toString()}")

    def read_note(self, name: str) -> str:
        """Read a small text file, returning an empty string if it does not exist."""
        if not self.has(name):
            return ""
        stream = self._fs.open(self._to_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, name: str, text: str) -> None:
        """Create or overwrite a small text file."""
        stream = self._fs.create(self._to_path(self._root, name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
