"""File system operations that the DataFrame API lacks, for any storage supported by Spark."""

import os
import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, location: str) -> bool:
        """Return whether a file or folder exists at `location`."""
        return self._hadoop.exists(self._path(location))

    def qualify(self, location: str) -> str:
        """Return `location` as a fully qualified URI."""
        return self._hadoop.makeQualified(self._path(location)).toString()

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in `folder`, or an empty list if it doesn't exist."""
        if not self.exists(folder):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._hadoop.listStatus(self._path(folder))
        )

    def read_text(self, location: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._hadoop.open(self._path(location))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, location: str, text: str) -> bool:
        """Atomically create a small text file. Return False if it already exists.

        Exactly one concurrent writer succeeds on POSIX file systems (via a hard link) and on those with an
        atomic no-overwrite rename, such as HDFS. Object stores such as S3 require one writer at a time.
        """
        temp_path = self._path(f"{location}.{uuid.uuid4().hex}.draft")
        target_path = self._path(location)
        stream = self._hadoop.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            temp_uri = self._hadoop.resolvePath(temp_path).toUri()
            if temp_uri.getScheme() != "file":
                return not self._hadoop.exists(target_path) and self._hadoop.rename(
                    temp_path, target_path
                )
            os.link(
                temp_uri.getPath(),
                os.path.join(
                    os.path.dirname(temp_uri.getPath()), target_path.getName()
                ),
            )
            return True
        except FileExistsError:
            return False
        finally:
            self._hadoop.delete(temp_path, False)

    def move_into(self, location: str, folder: str) -> bool:
        """Move a file or folder into `folder`, creating the destination if needed. Return False on failure."""
        source = self._path(location)
        self._hadoop.mkdirs(self._path(folder))
        return self._hadoop.rename(source, self._path(f"{folder}/{source.getName()}"))

    def make_temporary(self, folder: str) -> None:
        """Create a folder that is deleted when the application exits. It must not already exist."""
        if self.exists(folder):
            raise FileExistsError(folder)
        path = self._path(folder)
        self._hadoop.mkdirs(path)
        self._hadoop.deleteOnExit(path)
