"""Small-file I/O and folder listings on any file system that Spark can access."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def full_path(self) -> str:
        """Return the fully qualified path, which is valid from any working directory."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def create(self) -> None:
        """Create the folder and any missing parents."""
        self._files.mkdirs(self._hadoop_path(self.path))

    def claim(self) -> bool:
        """Claim the folder by writing a marker file. Return False if it is already claimed."""
        try:
            self.publish_text("_claimed", "")
        except FileExistsError:
            return False
        return True

    def has(self, name: str) -> bool:
        """Return whether ``name`` exists in the folder."""
        return self._files.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return sorted entry names, excluding those that Spark treats as hidden."""
        if not self._files.exists(self._hadoop_path(self.path)):
            return []
        entries = self._files.listStatus(self._hadoop_path(self.path))
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move_in(f"{self.path}/{temp_name}", name)

    def move_in(self, source_path: str, name: str) -> None:
        """Move ``source_path`` into this folder. Raises ``FileExistsError`` if ``name`` exists."""
        if self.has(name) or not self._files.rename(
            self._hadoop_path(source_path), self._entry(name)
        ):
            raise FileExistsError(f"{self.path}/{name}")
