"""Parquet tables with atomic commits, safe against job failures and retries.

Overwriting a Parquet folder deletes the old data before the new data is durable. Instead, each
change is written to a new folder and committed by a small metadata file. Nothing is ever deleted.
Each table supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Collection
from dataclasses import asdict, dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from tallyhouse.storage.files import Location, stream_options
from tallyhouse.storage.layouts import Layout

UNPARTITIONED = ""

_COMMIT_FILE = "_commit-{:010d}.json"
_COMMIT_FILES = "_commit-*.json"
# Delta-encode IDs and timestamps. Amounts and names are too high-cardinality to dictionary-encode.
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "7",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class Commit:
    """Metadata for a completed write: each partition's folder and the writer's ``progress``.

    ``progress`` tracks the applied loads or micro-batches and is committed atomically with the data.
    A commit in a multi-table ``release`` takes effect only once that release is published.
    """

    number: int
    schema: StructType
    layout: Layout | None
    folders: dict[str, str]
    progress: Any
    release: str | None = None

    def to_json(self) -> str:
        """Serialize the commit to JSON for the commit file."""
        return json.dumps(asdict(self) | {"schema": self.schema.jsonValue()})

    @classmethod
    def from_json(cls, text: str) -> "Commit":
        """Deserialize a commit from the output of ``to_json``."""
        fields = json.loads(text)
        fields["schema"] = StructType.fromJson(fields["schema"])
        fields["layout"] = fields["layout"] and Layout(**fields["layout"])
        return cls(**fields)


class Table:
    """A versioned table with full and partition overwrites, optionally as part of a ``release``.

    ``releases_dir`` contains one marker file per published release.
    """

    def __init__(
        self, location: Location, releases_dir: Location, release: str | None = None
    ):
        self.location = location
        self._published = releases_dir
        self._release = release

    def exists(self) -> bool:
        """Return whether the table has a visible commit."""
        return self._latest() is not None

    def current(self) -> Commit:
        """Return the latest visible commit."""
        if (commit := self._latest()) is None:
            raise FileNotFoundError(f"no table has been stored at {self.location.path}")
        return commit

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes."""
        commit = self.current()
        paths = [
            f"{self.location.path}/{folder}"
            for partition, folder in commit.folders.items()
            if partitions is None or partition in partitions
        ]
        reader = self.location.spark.read.schema(commit.schema)
        return (
            reader.option("basePath", self.location.path)
            .parquet(*paths)
            .drop("version")
        )

    def replace(
        self, df: DataFrame, layout: Layout | None = None, progress: Any = None
    ) -> None:
        """Overwrite the entire table with ``df``."""
        self._write(df, layout, {}, progress)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[str], progress: Any = None
    ) -> None:
        """Overwrite the given partitions with ``df``, leaving other partitions untouched."""
        commit = self.current()
        if commit.layout is None:
            raise ValueError(f"{self.location.path} is not partitioned")
        retained = {
            name: path
            for name, path in commit.folders.items()
            if name not in partitions
        }
        self._write(df, commit.layout, retained, progress)

    def superseded_folders(self) -> list[str]:
        """List the folders that no longer contain current data, for a retention job to delete."""
        commit = self.current()
        active_folders = set(commit.folders.values())
        active_versions = {folder.partition("/")[0] for folder in active_folders}
        superseded = []
        for version in self.location.names("version=*"):
            if version in active_versions:
                folders = (
                    f"{version}/{name}"
                    for name in (self.location / version).names("*=*")
                )
                superseded += [
                    folder for folder in folders if folder not in active_folders
                ]
            elif version < f"version={commit.number + 1:010d}":
                superseded.append(version)
        return [f"{self.location.path}/{folder}" for folder in superseded]

    def superseded_commits(self) -> list[str]:
        """List commit files older than the current one. Deleting them keeps the table fast to open."""
        current_file = _COMMIT_FILE.format(self.current().number)
        older_files = [
            name for name in self.location.names(_COMMIT_FILES) if name < current_file
        ]
        return [f"{self.location.path}/{name}" for name in older_files]

    def _last_number(self) -> int:
        name = self.location.last_name(_COMMIT_FILES)
        return int(name.removeprefix("_commit-").removesuffix(".json")) if name else 0

    def _latest(self) -> Commit | None:
        for number in range(self._last_number(), 0, -1):
            commit = Commit.from_json(
                (self.location / _COMMIT_FILE.format(number)).read_text()
            )
            release = commit.release
            if release in (None, self._release) or (self._published / release).exists():
                return commit
        return None

    def _write(
        self,
        df: DataFrame,
        layout: Layout | None,
        retained: dict[str, str],
        progress: Any,
    ) -> None:
        number = self._last_number() + 1
        version = f"version={number:010d}-{uuid.uuid4().hex[:8]}"
        folder = self.location / version
        if layout:
            df = layout.arrange(df)
            writer = (
                df.write.options(**_COMPRESSION_OPTIONS) if layout.packed else df.write
            )
            writer.partitionBy(layout.column).parquet(folder.path)
            names = folder.names("*=*")
            written = {
                unquote(name.partition("=")[2]): f"{version}/{name}" for name in names
            }
        else:
            df.write.parquet(folder.path)
            written = {UNPARTITIONED: version}
        if conflicts := sorted(written.keys() & retained.keys()):
            raise ValueError(
                f"rows belong to partitions that are not being replaced: {conflicts}"
            )
        commit = Commit(
            number, df.schema, layout, retained | written, progress, self._release
        )
        (self.location / _COMMIT_FILE.format(number)).write_text(commit.to_json())


class AppendTable:
    """An append-only table with one labelled folder per append.

    Rows are written to a hidden staging folder, committed by an empty marker file named after it,
    and only then moved to their final location. Storage that moves files one at a time may briefly
    expose a partial append, but never uncommitted rows. Appending under a committed label only
    completes the move, so replaying a micro-batch is idempotent.
    """

    def __init__(
        self, location: Location, schema: StructType, catalog_name: str | None = None
    ):
        self.location = location
        self.schema = schema
        self._catalog_name = catalog_name
        self._markers = location / "_appends"

    def holds(self, label: str) -> bool:
        """Return whether the append with this label has been committed."""
        return self._draft_of(label) is not None

    def labels(self, pattern: str) -> list[str]:
        """List the labels of committed appends that match a glob pattern."""
        return [label for label in self._markers.names(pattern) if self.holds(label)]

    def append(
        self, df: DataFrame, label: str, folder_by: Column | None = None
    ) -> None:
        """Append ``df`` in one atomic commit, optionally partitioned by ``folder_by``."""
        if not self.holds(label):
            staging_dir = self.location.new_draft()
            df = df.select(*self.schema.names)
            if folder_by is None:
                df.write.parquet(staging_dir.path)
            else:
                df.withColumn("part", folder_by).write.parquet(
                    staging_dir.path, partitionBy="part"
                )
            (self._markers / label / staging_dir.path.rpartition("/")[2]).touch()
        self.bring_into_view(label)

    def bring_into_view(self, label: str) -> None:
        """Move any remaining staged files of a committed append to its final folder."""
        (self.location / self._draft_of(label)).move_files(self.location / label)
        if self._catalog_name:
            # Invalidate the session's cached file listing; REFRESH TABLE would relist every file.
            self.location.spark.sql(
                f"ALTER TABLE {self._catalog_name} SET TBLPROPERTIES (last_append = '{label}')"
            )

    def read(self, labels: Collection[str] | None = None) -> DataFrame:
        """Read all completed appends, or only those with the given labels."""
        root = self.location.path
        paths = [root] if labels is None else [f"{root}/{label}" for label in labels]
        reader = self.location.spark.read.schema(self.schema)
        return reader.parquet(*paths, recursiveFileLookup=True)

    def read_subfolders(self, partitions: Collection[str]) -> DataFrame:
        """Read the given ``folder_by`` partitions, at least one of which must exist."""
        return self.read(
            [f"[!_]*/part={{{','.join(partitions)}}}"] if partitions else []
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream that picks up new appends."""
        reader = self.location.spark.readStream.schema(self.schema)
        configured_reader = reader.options(**stream_options(files_per_batch))
        return configured_reader.parquet(
            self.location.as_stream_source(), recursiveFileLookup=True
        )

    def _draft_of(self, label: str) -> str | None:
        return (self._markers / label).last_name("_draft-*")
