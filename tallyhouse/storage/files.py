"""Basic file operations for any file system that Spark can access."""

import uuid

from pyspark.sql import SparkSession

# Process a backlog in micro-batches of this size to limit the work lost on interruption.
_BYTES_PER_BATCH = 256 << 30
# By default a file stream skips files that are a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


class Location:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def absolute(self) -> "Location":
        """Return the fully qualified location, with its scheme and no relative components."""
        return Location(self.spark, self._system.makeQualified(self._path).toString())

    def depth(self) -> int:
        """Return the number of path components below the file system root."""
        return self.absolute()._path.depth()

    def make_folder(self) -> None:
        """Create a directory at this path if it does not exist."""
        self._system.mkdirs(self._path)

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._system.isFile(self._path)

    def names(self, pattern: str) -> list[str]:
        """List the names in this directory that match a glob pattern, in ascending order."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name in this directory that matches a glob pattern."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file, failing if it already exists."""
        staging_file = Location(self.spark, self.path.rpartition("/")[0]).new_draft()
        stream = self._system.create(staging_file._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        staging_file.rename(self)

    def touch(self) -> None:
        """Create an empty file, which is atomic on any storage system."""
        self._system.create(self._path, False).close()

    def new_draft(self) -> "Location":
        """Return a unique staging path in this directory that Spark's readers ignore."""
        return self / f"_draft-{uuid.uuid4().hex}"

    def rename(self, target: "Location") -> None:
        """Rename this file or directory to ``target``, which must not exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(
                f"cannot publish {target.path}: is a second writer running?"
            )

    def move_files(self, target: "Location") -> None:
        """Move this directory to ``target``, or move the data files left by an interrupted move."""
        if not target.exists():
            self.rename(target)
        elif not target.is_file():
            for name in self.names("[!_.]*"):
                (self / name).move_files(target / name)

    def as_stream_source(self) -> str:
        """Return a path that file streams accept: a directory, or a glob for a single file."""
        if not self.is_file():
            return self.path
        parent, separator, name = self.path.rpartition("/")
        return f"{parent}{separator}{{{name}}}"

    def _matches(self, pattern: str):
        return self._system.globStatus((self / pattern)._path) or []


def stream_options(files_per_batch: int | None) -> dict[str, int | str]:
    """Return file stream options that include old files and cap batches by file count or size."""
    if files_per_batch:
        return {"maxFileAge": _MAX_FILE_AGE, "maxFilesPerTrigger": files_per_batch}
    return {"maxFileAge": _MAX_FILE_AGE, "maxBytesPerTrigger": _BYTES_PER_BATCH}
