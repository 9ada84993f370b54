"""Path utilities backed by the Hadoop FileSystem API."""

from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from staplewatch.errors import BuildError


class Location:
    """A file or directory path with file system operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._system.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read the file as text. Raises ``ValueError`` if it is corrupt."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() != "ChecksumException":
                raise
            raise ValueError(f"{self.path} fails its checksum") from error
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def rename_to(self, destination: "Location") -> bool:
        return self._system.rename(self._path, destination._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)


def require_paths(spark: SparkSession, paths: Mapping[str, str]) -> None:
    """Raise a single ``BuildError`` listing any sources whose paths do not exist."""
    missing = {
        name: path for name, path in paths.items() if not Location(spark, path).exists()
    }
    if missing:
        raise BuildError(
            f"Missing {', '.join(missing)}: nothing at {', '.join(missing.values())}."
        )
