"""Paths on any file system that Spark can read: local disks, HDFS or object stores."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A fully qualified file or directory path. `str()` returns the path for Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = self._java("org.apache.hadoop.fs.Path")(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, child: str) -> "Location":
        return Location(self.spark, f"{self}/{child}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        return self._fs.isDirectory(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of this directory's non-hidden entries, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has_content(self) -> bool:
        """Return whether this path is a non-empty file or contains one at any depth, ignoring hidden entries."""
        return (
            any((self / name).has_content() for name in self.names())
            if self.is_folder()
            else self.size() > 0
        )

    def is_stream_output(self) -> bool:
        """Return whether this is a streaming file sink, whose readers only see the files in its metadata log."""
        return (self / "_spark_metadata").exists()

    def read_bytes(self) -> bytes:
        """Read the whole file into memory. Intended for small files."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read the whole file as UTF-8 text. Intended for small files."""
        return self.read_bytes().decode()

    def write_bytes(self, content: bytes) -> None:
        """Write `content` to a new file, failing if it already exists. Intended for small files."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Atomically create this directory with one small file in it, failing if it already exists.

        A file rename may overwrite its target, whereas a directory renamed to an existing one is moved inside it.
        """
        staging_name = f"_draft-{uuid4().hex}"
        staging_dir = Location(self.spark, f"{self._path.getParent()}/{staging_name}")
        (staging_dir / name).write_bytes(text.encode())
        if (
            self.exists()
            or not self._fs.rename(staging_dir._path, self._path)
            or (self / staging_name).exists()
        ):
            raise FileExistsError(str(self))

    def make_temporary(self) -> None:
        """Create this directory and mark it for deletion on application exit. It must not already exist."""
        if self.exists():
            raise FileExistsError(str(self))
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def discard(self) -> None:
        """Recursively delete this directory immediately. Only use it on a directory the caller has just written."""
        self._fs.delete(self._path, True)

    def _java(self, name: str):
        return getattr(self.spark._jvm, name)
