"""Access to small metadata files on any file system or object store configured for Spark."""

from pyspark.sql import SparkSession

from tablewise.session import unique_name


class StoragePath:
    """A Hadoop path, resolved the same way as in Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._store = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._store.makeQualified(hadoop_path)

    def __str__(self) -> str:
        """Return the fully qualified path, including its scheme, which resolves the same way on every node."""
        return self._path.toString()

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self._spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.getName()

    @property
    def parent(self) -> "StoragePath":
        """The parent directory. A root is its own parent."""
        return (
            self
            if self._path.isRoot()
            else StoragePath(self._spark, self._path.getParent().toString())
        )

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._store.exists(self._path)

    def names(self) -> list[str]:
        """List sorted entry names, excluding hidden ones that Spark ignores. Return ``[]`` for a missing directory."""
        entries = (
            self._store.listStatus(self._path)
            if self._store.isDirectory(self._path)
            else []
        )
        return sorted(
            name
            for entry in entries
            if not (name := entry.getPath().getName()).startswith((".", "_"))
        )

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._store.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = (self.parent / unique_name(".draft"))._path
        stream = self._store.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists() or not self._store.rename(temp_path, self._path):
            raise FileExistsError(f"{self} was made by another writer.")
