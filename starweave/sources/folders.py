"""Directory operations used by the jobs, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession

COMMIT_MARKER = "_COMMITTED"


class CommittableFolder:
    """A directory that uses a commit marker to signal that it is fully written."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._as_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._location = self._as_path(path)
        self._files = self._location.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._made_here = False

    @property
    def uri(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._files.makeQualified(self._location).toString()

    def commit(self) -> None:
        """Write the commit marker. Readers ignore a directory until it is committed."""
        self._files.create(self._as_path(self._location, COMMIT_MARKER), True).close()

    def is_committed(self) -> bool:
        return self._files.exists(self._as_path(self._location, COMMIT_MARKER))

    def children(self) -> list[str]:
        """Return the sorted names of the directory's immediate children, or an empty list if it doesn't exist."""
        if not self._files.exists(self._location):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._location).getLength()

    def create_temporary(self) -> None:
        """Create the directory, which must not already exist, and register it for deletion on application exit."""
        if self._files.exists(self._location):
            raise FileExistsError(self.path)
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)
        self._made_here = True

    def remove_temporary(self) -> None:
        """Delete the temporary directory immediately. Only allowed if this instance created it."""
        if not self._made_here:
            raise PermissionError(f"{self.path} was not created as a temporary folder")
        self._files.cancelDeleteOnExit(self._location)
        self._files.delete(self._location, True)
        self._made_here = False
