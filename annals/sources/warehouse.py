"""Write-audit-publish with atomic commits across multiple Parquet tables.

A job writes to new folders, validates its output, and then publishes a *release*: a small, numbered
JSON manifest that lists the folders of every table. Readers resolve tables through releases, so
they never see partial writes. Nothing is overwritten, so every earlier release stays readable until
a later one expires it. A warehouse supports one writer at a time.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from annals.session import use_concurrent_writers
from annals.sources.files import Folder, NewFolder
from annals.sources.scratch import MaterializedRows, create_scratch_folder
from annals.sources.tables import SchemaError, empty_table, is_superset_type, writer


class NotPublishedError(LookupError):
    """Raised when a release is not in the warehouse, or a table is not in a release."""


@dataclass(frozen=True)
class TableFiles:
    """The schema of written data and its folders, relative to the warehouse root."""

    schema: StructType
    folders: tuple[str, ...] = ()


@dataclass
class Release:
    """A snapshot of all tables, with job metadata such as batch progress in ``notes``.

    Releases numbered below ``oldest`` have expired.
    """

    root: Folder
    number: int = 0
    tables: dict[str, TableFiles] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    oldest: int = 1

    @property
    def spark(self) -> SparkSession:
        return self.root.spark

    def read(self, table: str) -> DataFrame:
        if table not in self.tables:
            raise NotPublishedError(
                f"{self.root.path} has no {table} in release {self.number}"
            )
        return self.read_files(self.tables[table])

    def read_files(self, files: TableFiles) -> DataFrame:
        if not files.folders:
            return empty_table(self.spark, files.schema)
        paths = [self.root.child(folder) for folder in files.folders]
        return self.spark.read.schema(files.schema).parquet(*paths)

    def size(self, table: str) -> int:
        """Return the table's storage size in bytes."""
        return sum(self.root.size(folder) for folder in self.tables[table].folders)

    def measured(self, table: str) -> MaterializedRows:
        return MaterializedRows(self.read(table), self.size(table))


@dataclass
class Draft(Release):
    """An uncommitted release, visible only to the job writing it and that job's threads."""

    _made: dict[str, Callable[[], None]] = field(
        default_factory=dict, repr=False, compare=False
    )
    _appending: Lock = field(default_factory=Lock, repr=False, compare=False)

    def create(self, table: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        self.tables.setdefault(table, TableFiles(schema.toNullable()))

    def drop(self, table: str) -> None:
        self.tables.pop(table, None)

    def widen(self, table: str, schema: StructType) -> None:
        """Evolve a table's schema by adding columns, which read as null from existing files."""
        existing = self.tables[table]
        schema = schema.toNullable()
        if not is_superset_type(schema, existing.schema):
            raise SchemaError(
                f"{schema.simpleString()} would drop or change a column of {table}"
            )
        self.tables[table] = TableFiles(schema, existing.folders)

    def replace(
        self, table: str, rows: DataFrame | TableFiles, **options: Any
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and read it back from storage."""
        self.tables[table] = (
            rows if isinstance(rows, TableFiles) else self._write(table, rows, options)
        )
        return self.read(table)

    def append(self, table: str, rows: DataFrame | TableFiles) -> DataFrame:
        """Append ``rows`` to the table and read only the appended rows back from storage."""
        self.create(table, rows.schema)
        schema = self.tables[table].schema
        if set(schema.fields) != set(rows.schema.toNullable().fields):
            raise SchemaError(
                f"{table} cannot take rows of {rows.schema.simpleString()}"
            )
        new_files = (
            rows if isinstance(rows, TableFiles) else self._write(table, rows, {})
        )
        with self._appending:
            self.tables[table] = TableFiles(
                schema, self.tables[table].folders + new_files.folders
            )
        return self.read_files(new_files)

    def replace_part(self, table: str, partition: str, rows: DataFrame) -> DataFrame:
        """Overwrite the named partition with ``rows``, creating it if it does not exist."""
        self.create(table, rows.schema)
        existing = self.tables[table]
        label = f"{table}/{partition}"
        other_folders = tuple(
            folder for folder in existing.folders if not folder.startswith(f"{label}/")
        )
        self.tables[table] = TableFiles(existing.schema, other_folders)
        return self.append(table, self._write(label, rows, {}))

    def split(
        self,
        label: str,
        rows: DataFrame,
        partition_col: str,
        columns: Mapping[str, Sequence[str]],
    ) -> dict[str, TableFiles]:
        """Write several outputs in one pass, ready for ``append`` or ``replace``.

        ``partition_col`` routes each row to an output; ``columns`` maps each output to its columns.
        """
        folder = self._new_folder(label)
        with use_concurrent_writers(rows.sparkSession):
            writer(rows).partitionBy(partition_col).parquet(folder.path)
        schema = rows.schema.toNullable()
        outputs = {}
        for output, names in columns.items():
            partition = f"{partition_col}={output}"
            output_folders = (
                (f"{folder.name}/{partition}",) if folder.exists(partition) else ()
            )
            self._made.update(
                dict.fromkeys(output_folders, partial(folder.remove, partition))
            )
            outputs[output] = TableFiles(
                StructType([schema[name] for name in names]), output_folders
            )
        return outputs

    def append_each(
        self,
        label: str,
        rows: DataFrame,
        partition_col: str,
        columns: Mapping[str, Sequence[str]],
    ) -> dict[str, DataFrame]:
        """Partition rows with ``split`` and append each output to the table of the same name."""
        outputs = self.split(label, rows, partition_col, columns)
        return {table: self.append(table, files) for table, files in outputs.items()}

    def append_shared(
        self, label: str, rows: DataFrame, columns: Mapping[str, Sequence[str]]
    ) -> None:
        """Write rows once and append them to several tables, each projecting its ``columns``."""
        shared_files = self._write(label, rows, {})
        for table, names in columns.items():
            schema = StructType([shared_files.schema[name] for name in names])
            self.append(table, TableFiles(schema, shared_files.folders))

    def withdraw_before(self, number: int) -> None:
        """Expire releases before ``number`` on publish, so they cannot be read or restored."""
        self.oldest = max(self.oldest, number)

    def publish(self) -> Release:
        """Commit the draft. Fails if another job has published since the draft was created."""
        tables = {
            name: {"schema": files.schema.jsonValue(), "folders": files.folders}
            for name, files in self.tables.items()
        }
        manifest_json = json.dumps(
            {"oldest": self.oldest, "notes": self.notes, "tables": tables}
        )
        self.root.create_text(_release_file(self.number), manifest_json)
        return Release(
            self.root, self.number, dict(self.tables), dict(self.notes), self.oldest
        )

    def _new_folder(self, label: str) -> NewFolder:
        return NewFolder(self.spark, self.root.path, f"{label}/{self.number:08d}")

    def _write(
        self, table: str, rows: DataFrame, options: Mapping[str, Any]
    ) -> TableFiles:
        folder = self._new_folder(table)
        writer(rows).options(**options).parquet(folder.path)
        self._made[folder.name] = folder.remove
        return TableFiles(rows.schema.toNullable(), (folder.name,))


class Warehouse:
    """The releases stored under one root folder. Release 0 is the empty warehouse."""

    def __init__(self, spark: SparkSession, path: str):
        self.root = Folder(spark, path)
        # Maps each folder written by this instance's drafts to a callback that deletes it.
        self._made: dict[str, Callable[[], None]] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Warehouse":
        """Create a temporary warehouse that is deleted when the Spark application exits."""
        return cls(spark, create_scratch_folder(spark, label).path)

    def release(self, number: int) -> Release:
        if number > 0 and number < self.latest().oldest:
            raise NotPublishedError(
                f"release {number} of {self.root.path} has been withdrawn"
            )
        return self._load(number)

    def latest(self) -> Release:
        """Return the latest release. Numbers are contiguous, so binary search avoids a listing."""

        def is_unpublished(number: int) -> bool:
            return not self.root.exists(_release_file(number))

        upper_bound = 1
        while not is_unpublished(upper_bound):
            upper_bound *= 2
        return self._load(bisect_left(range(1, upper_bound), True, key=is_unpublished))

    def draft(self, base: Release | None = None) -> Draft:
        """Create a draft from the tables and metadata of ``base``, by default the latest release."""
        latest = self.latest()
        base = base or latest
        tables = dict(base.tables)
        notes = dict(base.notes)
        return Draft(
            self.root, latest.number + 1, tables, notes, latest.oldest, self._made
        )

    def empty_draft(self) -> Draft:
        """Create a draft that resets the warehouse."""
        return self.draft(self.release(0))

    def save(self, table: str, rows: DataFrame, **options: Any) -> DataFrame:
        """Overwrite one table, publish it immediately, and return the stored table."""
        draft = self.draft()
        stored_df = draft.replace(table, rows, **options)
        draft.publish()
        return stored_df

    def remove_withdrawn(self) -> None:
        """Delete folders written by this instance that no retained release references.

        Call this between drafts. Output of earlier runs is never deleted; see ``left_behind``.
        """
        latest = self.latest()
        if latest.oldest > 1:
            referenced = self._folders(range(latest.oldest, latest.number + 1))
            for folder in self._made.keys() - referenced:
                self._made.pop(folder)()

    def left_behind(self) -> list[str]:
        """Return existing paths referenced only by expired releases, for manual deletion."""
        latest = self.latest()
        referenced = self._folders(range(latest.oldest, latest.number + 1))
        orphaned = sorted(self._folders(range(1, latest.oldest)) - referenced)
        return [
            self.root.child(folder) for folder in orphaned if self.root.exists(folder)
        ]

    def _folders(self, numbers: range) -> set[str]:
        tables = (
            files for number in numbers for files in self._load(number).tables.values()
        )
        return {folder for files in tables for folder in files.folders}

    def _load(self, number: int) -> Release:
        if number == 0:
            return Release(self.root)
        if not self.root.exists(_release_file(number)):
            raise NotPublishedError(f"{self.root.path} has no release {number}")
        manifest = json.loads(self.root.read_text(_release_file(number)))
        tables = {
            name: TableFiles(
                StructType.fromJson(files["schema"]), tuple(files["folders"])
            )
            for name, files in manifest["tables"].items()
        }
        return Release(
            self.root, number, tables, manifest["notes"], manifest.get("oldest", 1)
        )


def _release_file(number: int) -> str:
    return f"_releases/{number:08d}.json"
