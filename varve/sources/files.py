"""Read and write small files on any file system Spark can access."""

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_class(location)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def names(self) -> list[str]:
        """Return the names of the folder's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def read(self, name: str) -> str | None:
        """Return a file's text, or None if it does not exist."""
        path = self._path_class(self._path, name)
        if not self._files.exists(path):
            return None
        stream = self._files.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, name: str, content: str | bytes) -> None:
        """Create or overwrite a file."""
        stream = self._files.create(self._path_class(self._path, name), True)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
