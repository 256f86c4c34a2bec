"""Hadoop FileSystem wrappers for listing folders and reading and writing small marker files."""

from bisect import bisect_left
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system that the session can access. It need not exist yet.

    ``path`` is fully qualified, including the file system scheme.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._to_path(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._folder = self._files.makeQualified(hadoop_path)
        self.path: str = self._folder.toString()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def create(self) -> "Folder":
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._folder)
        return self

    def is_file(self) -> bool:
        """Return whether the path points to a file."""
        return self._files.isFile(self._folder)

    def depth(self) -> int:
        """Return the number of components in the folder's absolute path."""
        return self._folder.depth()

    def names(self) -> list[str]:
        """Return sorted file and subfolder names, or an empty list if the folder is missing."""
        if not self._files.exists(self._folder):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._folder)
        )

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder with this name exists."""
        return self._files.exists(self._to_path(self._folder, name))

    def count_numbered(self, pattern: str) -> int:
        """Count ``pattern`` entries numbered consecutively from 0, without listing the folder."""

        def is_missing(index: int) -> bool:
            return not self.has(pattern.format(index))

        upper_bound = 0
        while not is_missing(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(
            range(upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder, failing if the destination exists.

        On an object store, neither the existence check nor a subfolder rename is atomic.
        """
        src, dst = (self._to_path(self._folder, child) for child in (name, new_name))
        if self.has(new_name) or not self._files.rename(src, dst):
            raise FileExistsError(f"{self.path}/{new_name}")

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._to_path(self._folder, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file atomically, failing if it already exists."""
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._files.create(self._to_path(self._folder, temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)


class TemporaryFolder(Folder):
    """A uniquely named subfolder that is deleted on application exit, unless removed earlier.

    This is the only kind of folder that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/orderloom-{uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._folder)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._files.delete(self._folder, True)
        self._files.cancelDeleteOnExit(self._folder)
