"""Consistent, versioned snapshots of the stored tables.

Jobs read either an *export*, a folder with one `NAME.parquet` per table, or a *snapshot*, a folder
whose `_snapshot.json` manifest lists each table's Parquet folders and the last issued ids. An
incoming table may also be a `NAME.json` folder of JSON Lines files.

A commit writes only the changed tables or rows and references existing files for the rest.
The manifest is written last, so commits are atomic for readers. A login log that is written
in full is partitioned by day.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from doorward.plans.concurrency import run_concurrently
from doorward.schema import (
    ARCHIVES,
    INCOMING_SPECS,
    LOGIN_LOGS,
    STORED_SPECS,
    TableSpec,
    get_table_spec,
)
from doorward.sources import files
from doorward.sources.daily_log import (
    create_daily_log,
    is_daily_log,
    would_write_small_files,
    read_log_parts,
)
from doorward.sources.documents import is_json, read_requests
from doorward.sources.parquet import read_table, compute_or_load_table, save_table
from doorward.sources.streams import read_stream
from doorward.tables import Changes, Tables

MANIFEST = "_snapshot.json"
MAX_PARTS = 64

_SNAPSHOT_TABLES = (*(spec.name for spec in STORED_SPECS), *ARCHIVES)


@dataclass(frozen=True)
class Folders:
    """Input paths for a job whose stored tables and incoming requests are in separate folders."""

    state: str
    requests: str


Source = str | Folders


class CommittedBatch(NamedTuple):
    """The result of a commit: the new snapshot and the persisted outcome of each request."""

    snapshot: "Snapshot"
    outcomes: DataFrame


@dataclass(frozen=True)
class Snapshot:
    """One version of the tables, represented by each table's Parquet paths."""

    spark: SparkSession
    folder: str
    parts: Mapping[str, list[str]]
    last_ids: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, source: Source) -> "Snapshot":
        """Open an export or a committed snapshot, together with any incoming tables."""
        folders = source if isinstance(source, Folders) else Folders(source, source)
        state_path, requests_path = (
            files.qualify_path(spark, str(path))
            for path in (folders.state, folders.requests)
        )
        parts = _find_export_paths(
            spark, requests_path, INCOMING_SPECS, "parquet", "json"
        )
        last_ids = {}
        if is_snapshot(spark, state_path):
            manifest = files.read_metadata(spark, f"{state_path}/{MANIFEST}")
            last_ids = manifest["last_ids"]
            for name, paths in manifest["tables"].items():
                parts[name] = [
                    path if "/" in path else f"{state_path}/{path}" for path in paths
                ]
        else:
            parts |= _find_export_paths(spark, state_path, STORED_SPECS, "parquet")
        if not parts:
            raise FileNotFoundError(
                f"{state_path} holds neither a finished snapshot nor exported tables"
            )
        return cls(spark, state_path, parts, last_ids)

    @cached_property
    def tables(self) -> Tables:
        """The tables as lazily loaded DataFrames."""
        return Tables(
            {name: partial(self._read, name) for name in self.parts}, self.last_ids
        )

    def log_since(self, start_date: date) -> DataFrame:
        """Read the login log from `start_date` on, pruning earlier partitions. Older rows may still be included."""
        if LOGIN_LOGS.name not in self.parts:
            raise LookupError(f"{self.folder} has no login log")
        return read_log_parts(self.spark, self.parts[LOGIN_LOGS.name], start_date)

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read a table as a streaming DataFrame."""
        return read_stream(self.spark, self.parts[name], name, files_per_batch)

    def added(self, name: str) -> DataFrame:
        """Read the rows that this snapshot appended to a table, including any extra columns."""
        return self.spark.read.parquet(appended_rows_path(self.folder, name))

    def publish(self, changes: Changes, folder: str) -> "Snapshot":
        """Apply `changes` and write the resulting snapshot to `folder`.

        A rerun skips tables that are already written, so `changes` must be deterministic.
        An already committed snapshot is left unchanged.
        """
        if not is_snapshot(self.spark, folder):
            parts = {
                name: self.parts[name]
                for name in _SNAPSHOT_TABLES
                if name in self.parts
            }
            outputs = {}
            for name, df in changes.replaced.items():
                outputs[name] = df.select(*get_table_spec(name).columns)
                parts[name] = [name]
            for name, df in changes.appended.items():
                if len(parts.setdefault(name, [])) >= MAX_PARTS:
                    # Compact the small appends into one part without rewriting the large base part.
                    outputs[f"{name}_merged"] = read_table(
                        self.spark, parts[name][1:], name
                    )
                    parts[name] = [parts[name][0], f"{name}_merged"]
                outputs[_added(name)] = df
                parts[name] = [*parts[name], _added(name)]

            write_tasks = [
                partial(
                    self._rewrite_log if part == LOGIN_LOGS.name else save_table,
                    df,
                    f"{folder}/{part}",
                )
                for part, df in outputs.items()
            ]
            last_ids, *_ = run_concurrently(
                self.spark, [partial(self.tables.last_ids_after, changes), *write_tasks]
            )
            files.write_metadata(
                self.spark,
                f"{folder}/{MANIFEST}",
                {"tables": parts, "last_ids": last_ids},
            )
        return Snapshot.open(self.spark, folder)

    def _rewrite_log(self, df: DataFrame, path: str) -> None:
        existing_parts = self.parts.get(LOGIN_LOGS.name)
        repartition = (
            not is_daily_log(self.spark, existing_parts[0])
            if existing_parts
            else would_write_small_files(df)
        )
        create_daily_log(df, path, repartition)

    def commit(
        self,
        folder: str,
        decide: Callable[[Tables], DataFrame],
        build_changes: Callable[[Tables, DataFrame], Changes],
    ) -> CommittedBatch:
        """Process a batch of requests and publish the resulting changes to `folder`, exactly once.

        The outcomes, including any generated tokens, salts and ids, are persisted first. The tables are
        derived from that copy, so the two stay consistent after an executor failure or a rerun.
        """
        outcomes = compute_or_load_table(
            self.spark, outcomes_path(folder), partial(decide, self.tables)
        )
        if is_snapshot(self.spark, folder):
            return CommittedBatch(Snapshot.open(self.spark, folder), outcomes)
        return CommittedBatch(
            self.publish(build_changes(self.tables, outcomes), folder), outcomes
        )

    def _read(self, name: str) -> DataFrame:
        paths = self.parts[name]
        if name == LOGIN_LOGS.name:
            return read_log_parts(self.spark, paths)
        return (
            read_requests(self.spark, paths[0], name)
            if is_json(paths[0])
            else read_table(self.spark, paths, name)
        )


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open an export or snapshot and return its tables."""
    return Snapshot.open(spark, source).tables


def write_tables(tables: Tables, folder: str) -> Snapshot:
    """Write all seven stored tables, and any archives, as a self-contained snapshot."""
    spark = tables.users.sparkSession
    full_rewrite = Changes(
        replaced={
            name: tables[name]
            for name in _SNAPSHOT_TABLES
            if name in tables or name not in ARCHIVES
        }
    )
    return Snapshot(spark, folder, {}, tables.last_ids_after(full_rewrite)).publish(
        full_rewrite, folder
    )


def is_snapshot(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains a committed snapshot."""
    return files.exists(spark, f"{folder}/{MANIFEST}")


def outcomes_path(folder: str) -> str:
    """Return the path of a committed batch's request outcomes."""
    return f"{folder}/outcomes"


def appended_rows_path(folder: str, name: str) -> str:
    """Return the path of the rows that a snapshot appended to a table."""
    return f"{folder}/{_added(name)}"


def _added(name: str) -> str:
    return f"{name}_added"


def _find_export_paths(
    spark: SparkSession, folder: str, specs: tuple[TableSpec, ...], *formats: str
) -> dict[str, list[str]]:
    """Return the path of each table found in `folder`, using the first available of `formats`."""
    existing_names = files.list_names(spark, folder)
    return {
        spec.name: [f"{folder}/{spec.name}.{suffix}"]
        for suffix in reversed(formats)
        for spec in specs
        if f"{spec.name}.{suffix}" in existing_names
    }
