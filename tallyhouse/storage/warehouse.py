"""A warehouse directory and the catalog namespace that exposes its tables to SQL users."""

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from copy import copy
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.session import run_concurrently
from tallyhouse.storage.files import Location
from tallyhouse.storage.layouts import Layout
from tallyhouse.storage.scratch import ScratchFolder, register_cleanup
from tallyhouse.storage.tables import UNPARTITIONED, AppendTable, Commit, Table

DEFAULT_NAMESPACE = "payments"

_SCHEMA_FILE = "_schema.ddl"


class Warehouse:
    """The storage root for tables and streaming checkpoints."""

    def __init__(
        self, spark: SparkSession, root: str, namespace: str = DEFAULT_NAMESPACE
    ):
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", namespace):
            raise ValueError(f"not a valid namespace: {namespace!r}")
        self.spark = spark
        self.root = Location(spark, root).absolute()
        self.namespace = namespace
        self._published = self.root / "_releases"
        self._release: str | None = None

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared checkpoint directory for a one-off run."""
        folder = ScratchFolder(spark)
        namespace = f"scratch_{uuid.uuid4().hex}"
        register_cleanup(
            lambda: spark.sql(f"DROP DATABASE IF EXISTS {namespace} CASCADE")
        )
        return cls(spark, folder.path, namespace)

    @contextmanager
    def release(self, name: str | None = None) -> Iterator["Warehouse"]:
        """Yield a warehouse whose table overwrites are published atomically when the block exits.

        A single marker file publishes all of them. If the block fails, none become visible, but a
        later release with the same ``name`` resumes from the staged writes. A nested release joins
        the enclosing one.
        """
        if self._release:
            yield self
            return
        staged_warehouse = copy(self)
        staged_warehouse._release = name = name or uuid.uuid4().hex
        yield staged_warehouse
        (self._published / name).touch()
        for table_name in self.table_names():
            if self.table(table_name).current().release == name:
                self.register(table_name)

    def table(self, name: str) -> Table:
        """Return the versioned table with this name, whether or not it exists yet."""
        return Table(self.root / name, self._published, self._release)

    def table_names(self) -> list[str]:
        """List the names of existing versioned tables."""
        return [name for name in self.root.names("*") if self.table(name).exists()]

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a versioned table."""
        return self.table(name).read()

    def store(
        self, name: str, df: DataFrame, layout: Layout | None = None
    ) -> DataFrame:
        """Overwrite a table, register it in the catalog and read it back by name."""
        self.table(name).replace(df, layout)
        self.register(name)
        return (
            self.read(name) if self._release else self.spark.table(self.qualified(name))
        )

    def store_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Store multiple independent tables concurrently."""
        stored = run_concurrently(
            self.spark, lambda name: self.store(name, tables[name]), tables
        )
        return dict(zip(tables, stored))

    def register(self, name: str) -> None:
        """Register a table's published folders as an external table in the catalog."""
        if self._release:
            return
        table = self.table(name)
        commit = table.current()
        root = table.location.path
        if commit.layout is None:
            folder = f"{root}/{commit.folders[UNPARTITIONED]}"
            if self._declare(name, commit.schema, folder):
                self._alter(name, f"SET LOCATION {_quote_sql_string(folder)}")
        else:
            clause = f"PARTITIONED BY ({commit.layout.column})"
            self._point_partitions(
                name, commit, self._declare(name, commit.schema, root, clause)
            )

    def append_table(self, name: str, schema: StructType) -> AppendTable:
        """Return the append-only table with this name, creating and registering it if needed."""
        folder = self.root / name
        if not (folder / _SCHEMA_FILE).exists():
            (folder / _SCHEMA_FILE).write_text(schema.toNullable().toDDL())
        self._declare(name, schema, folder.path, "OPTIONS (recursiveFileLookup true)")
        return AppendTable(folder, schema, self.qualified(name))

    def create_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a view in the warehouse's namespace and return it."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")
        return self.spark.table(self.qualified(name))

    def register_all(self) -> None:
        """Register every stored table, for sessions whose catalog does not contain them yet."""
        for name in self.root.names("*"):
            if self.table(name).exists():
                self.register(name)
            elif (schema_file := self.root / name / _SCHEMA_FILE).exists():
                self.append_table(name, StructType.fromDDL(schema_file.read_text()))

    def qualified(self, name: str) -> str:
        """Return the namespace-qualified table name."""
        return f"{self.namespace}.{name}"

    def _declare(
        self, name: str, schema: StructType, path: str, clause: str = ""
    ) -> dict[str, str]:
        """Create or recreate the catalog table, or return its properties if its DDL is unchanged."""
        table = self.qualified(name)
        ddl = f"({schema.toNullable().toDDL()}) USING PARQUET {clause}"
        ddl_hash = uuid.uuid5(uuid.NAMESPACE_URL, f"{self.root.path} {ddl}").hex
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.namespace} LOCATION {_quote_sql_string(self.root.path)}"
        )
        if self.spark.catalog.tableExists(table):
            properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {table}").collect())
            if properties.get("form") == ddl_hash:
                return properties
            # Only external tables can be dropped without deleting their data files.
            if self.spark.catalog.getTable(table).tableType != "EXTERNAL":
                raise ValueError(f"{table} exists and is not an external table")
            self.spark.sql(f"DROP TABLE {table}")
        self.spark.sql(
            f"CREATE TABLE {table} {ddl} LOCATION {_quote_sql_string(path)} "
            f"TBLPROPERTIES (form = '{ddl_hash}')"
        )
        return {}

    def _point_partitions(
        self, name: str, commit: Commit, properties: Mapping[str, str]
    ) -> None:
        """Add, relocate and drop only the partitions that changed since the last catalog sync."""
        registered = set()
        synced_version = properties.get("newest_version", "")
        if properties:
            partition_rows = self.spark.sql(
                f"SHOW PARTITIONS {self.qualified(name)}"
            ).collect()
            registered = {
                unquote(entry.partition("=")[2]) for (entry,) in partition_rows
            }
            synced_version = (
                synced_version if (self.root / name / synced_version).exists() else ""
            )

        def partition_sql(value: str) -> str:
            return f"PARTITION ({commit.layout.column} = {_quote_sql_string(value)})"

        def location_sql(value: str) -> str:
            return f"LOCATION {_quote_sql_string(f'{self.root.path}/{name}/{commit.folders[value]}')}"

        versions = {
            value: folder.partition("/")[0] for value, folder in commit.folders.items()
        }
        if added := versions.keys() - registered:
            self._alter(
                name,
                "ADD "
                + " ".join(f"{partition_sql(v)} {location_sql(v)}" for v in added),
            )
        for value in versions.keys() & registered:
            if versions[value] > synced_version:
                self._alter(name, f"{partition_sql(value)} SET {location_sql(value)}")
        if removed := registered - versions.keys():
            self._alter(name, "DROP " + ", ".join(map(partition_sql, removed)))
        latest_version = max(versions.values(), default="")
        self._alter(name, f"SET TBLPROPERTIES (newest_version = '{latest_version}')")

    def _alter(self, name: str, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} {clause}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
