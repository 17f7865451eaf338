"""A thin wrapper around the Hadoop FileSystem API for the file operations that tables need."""

import os

from pyspark.sql import SparkSession


class FileSystem:
    """The Hadoop file system for ``path``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._print = getattr(
            spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, which resolves identically in every process."""
        return str(self._fs.makeQualified(self._path(path)))

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is an existing file rather than a folder."""
        return self._fs.isFile(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        paths = self._paths_of(self._fs.listStatus(self._path(folder)))
        if not len(paths):
            return []
        # Stringify in the JVM: one Py4J call per entry would be far slower than the listing itself.
        entries = self._print(paths).removesuffix("}").split(f",{paths[0].getParent()}")
        return sorted(path.rpartition("/")[2] for path in entries)

    def size(self, path: str) -> int:
        """Return the total size in bytes of everything under ``path``."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def set_time(self, path: str, mtime_ms: int) -> None:
        """Set the modification time of a file created by this process."""
        self._fs.setTimes(self._path(path), mtime_ms, -1)

    def publish(self, staging_path: str, target_path: str) -> None:
        """Move a staged file or folder to ``target_path``, which must not exist.

        If concurrent jobs publish a file to the same path, exactly one succeeds.
        """
        source = self._fs.resolvePath(self._path(staging_path))
        destination = self._path(target_path)
        self._fs.mkdirs(destination.getParent())
        if self._fs.exists(destination):
            raise FileExistsError(target_path)
        if source.toUri().getScheme() == "file" and self.is_file(staging_path):
            # Use a hard link because a local rename would overwrite a concurrently created file.
            folder = self._fs.resolvePath(destination.getParent()).toUri().getPath()
            os.link(source.toUri().getPath(), f"{folder}/{destination.getName()}")
            self.remove(staging_path)
        elif not self._fs.rename(self._path(staging_path), destination):
            error_cls = FileExistsError if self.exists(target_path) else OSError
            raise error_cls(f"could not rename {staging_path} to {target_path}")

    def remove(self, path: str) -> None:
        """Recursively delete a file or folder created by this process."""
        self._fs.delete(self._path(path), True)
