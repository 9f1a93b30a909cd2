"""A deployment's data lake: zones of versioned tables, and reports.

Data is never overwritten or deleted. A commit writes new folders and then atomically updates the zone's pointer,
so readers always see a consistent snapshot, and uncommitted files from a failed job are never read.

The cost of an incremental write is proportional to the data it changes. Each one gets its own folder, and folders
are compacted only with others of the same generation, so a table has few folders and a row is rewritten once per
generation. Keyed tables are bucketed by their first key column and sorted, so lookups read only the matching buckets.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from slatemill.errors import ArtifactNotFoundError
from slatemill.limits import Limit
from slatemill.session import run_concurrently
from slatemill.sources.files import (
    Document,
    VersionLog,
    to_absolute_path,
    get_file_signatures,
    list_subfolder_names,
)
from slatemill.sources.scratch import new_scratch_path

# Read and write options that make each format round-trip values exactly.
FORMAT_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "json": {"ignoreNullFields": False},
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}

# Compaction threshold: this many folders of one generation are merged into one folder of the next.
FOLDERS_PER_MERGE = 8
# Number of buckets for a keyed table. An existing table keeps the bucket count it was created with.
KEY_BUCKETS = Limit("spark.slatemill.keyBuckets", 16)


@dataclass(frozen=True)
class Append:
    """Rows to append to a table. Files are sorted by the ``time`` column to enable data skipping on range scans."""

    rows: DataFrame
    time: str | None = None


@dataclass(frozen=True)
class Upsert:
    """Rows to insert into a table, replacing any existing row with the same key. Keys must be unique."""

    rows: DataFrame
    keys: Sequence[str]


@dataclass(frozen=True)
class ExternalFiles:
    """Rows read from Parquet files at ``path``, outside the zone. The files are registered instead of copied.

    Files added to ``path`` later are excluded from the table, and reads fail if a registered file has changed.
    """

    rows: DataFrame
    path: str


# The write operation to apply to each named table. A plain DataFrame replaces the table.
Change = DataFrame | Append | Upsert | ExternalFiles
Changes = Mapping[str, Change]


@dataclass(frozen=True)
class Snapshot:
    """A zone's tables and metadata (``facts``) as of one commit. Version 0 is the zone before its first commit."""

    zone: Zone
    version: int
    tables: Mapping[str, Document]
    facts: Document

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str, matching: DataFrame | None = None) -> DataFrame:
        """Read a table, optionally filtered by a semi join on the columns of ``matching``."""
        rows = self.scan(name, matching)
        keys = self.tables[name]["keys"]
        if keys and len(self.tables[name]["parts"]) > 1:
            rows = _get_latest_per_key(rows, keys)
        return rows.drop("_version") if keys else rows

    def scan(self, name: str, matching: DataFrame | None = None) -> DataFrame:
        """Read a table like :meth:`read`, but include rows superseded by a later upsert."""
        if name not in self:
            raise ArtifactNotFoundError(f"no table {name!r} in {self.zone.path}")
        table = self.tables[name]
        paths = self.folders(name)
        if "stamps" in table:
            paths = _get_verified_files(self.zone.spark, table)
        if (
            matching is not None
            and table["keys"]
            and table["keys"][0] in matching.columns
        ):
            target_buckets = {
                f"_bucket={row[0]}"
                for row in matching.selectExpr(_build_bucket_sql(table))
                .distinct()
                .collect()
            }
            folder_buckets = zip(paths, (part["buckets"] for part in table["parts"]))
            paths = [
                f"{folder}/{bucket}"
                for folder, buckets in folder_buckets
                for bucket in buckets
                if bucket in target_buckets
            ]
        options = {**FORMAT_OPTIONS[table["format"]], "recursiveFileLookup": True}
        rows = self.zone.spark.read.load(
            paths, table["format"], StructType.fromJson(table["schema"]), **options
        )
        return (
            rows
            if matching is None
            else rows.join(matching, matching.columns, "left_semi")
        )

    def pinned_path(self, name: str) -> str | None:
        """Return the source path of an external table, or None for a table managed by the zone."""
        return self.tables[name].get("source")

    def folders(self, name: str) -> list[str]:
        return [
            f"{self.zone.path}/{part['folder']}" for part in self.tables[name]["parts"]
        ]


class Zone:
    """A group of tables that are committed together, along with a small amount of JSON metadata (``facts``)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.pointer = VersionLog(spark, f"{path}/_pointer")

    def exists(self) -> bool:
        return self.pointer.size() > 0

    def latest(self) -> Snapshot:
        return self.at(self.pointer.size())

    def at(self, version: int) -> Snapshot:
        manifest = (
            self.pointer.read(version) if version else {"tables": {}, "facts": {}}
        )
        return Snapshot(self, version, manifest["tables"], manifest["facts"])

    def commit(
        self,
        changes: Changes,
        facts: Document | None = None,
        file_format: str = "parquet",
    ) -> Snapshot:
        """Write all ``changes`` and commit them atomically. Other tables and metadata are preserved."""
        return ZoneTransaction(self, file_format).commit(changes, facts)


class ZoneTransaction:
    """A transaction that stages a zone's next version, for tables that are derived from one another."""

    def __init__(self, zone: Zone, file_format: str = "parquet"):
        self._base = zone.latest()
        self._format = file_format
        self._next = replace(
            self._base, version=self._base.version + 1, tables=dict(self._base.tables)
        )

    def write(self, name: str, change: Change) -> DataFrame:
        """Write one table immediately and read it back. Other readers see it only after the commit."""
        self._write(name, change)
        return self._next.read(name)

    def commit(self, changes: Changes, facts: Document | None = None) -> Snapshot:
        """Write any remaining ``changes`` and commit the new version atomically."""
        zone = self._base.zone
        run_concurrently(
            zone.spark, *[partial(self._write, *change) for change in changes.items()]
        )
        snapshot = replace(self._next, facts={**self._base.facts, **(facts or {})})
        zone.pointer.write(
            snapshot.version, {"facts": snapshot.facts, "tables": snapshot.tables}
        )
        return snapshot

    def _write(self, name: str, change: Change) -> None:
        rows = change if isinstance(change, DataFrame) else change.rows
        existing_table = (
            self._base.tables.get(name, {})
            if isinstance(change, Append | Upsert)
            else {}
        )
        table = {
            "format": self._format,
            "keys": [],
            "parts": existing_table.get("parts", []),
        }
        if isinstance(change, Upsert):
            rows = rows.selectExpr("*", f"{self._next.version} AS _version")
            n_buckets = existing_table.get(
                "n_buckets", KEY_BUCKETS.of(rows.sparkSession)
            )
            table |= {"keys": list(change.keys), "n_buckets": n_buckets}
        table["schema"] = rows.schema.jsonValue()
        if isinstance(change, ExternalFiles):
            table |= {
                "source": change.path,
                "stamps": _get_input_file_signatures(change),
            }
        else:
            table["parts"] = self._with_new_part(
                name, table, rows, change.time if isinstance(change, Append) else None
            )
        self._next.tables[name] = table

    def _with_new_part(
        self, name: str, table: Document, rows: DataFrame, time: str | None
    ) -> list[Document]:
        """Write ``rows`` and any parts due for compaction to one new folder, and return the updated part list."""
        retained_parts, generation, keys = table["parts"], 0, table["keys"]
        while (
            sum(part["generation"] == generation for part in retained_parts)
            >= FOLDERS_PER_MERGE - 1
        ):
            retained_parts, generation = [
                part for part in retained_parts if part["generation"] != generation
            ], generation + 1
        if generation:
            to_compact = {
                **table,
                "parts": [
                    part for part in table["parts"] if part not in retained_parts
                ],
            }
            rows = rows.unionByName(
                replace(self._base, tables={name: to_compact}).scan(name)
            )
            rows = (
                _get_latest_per_key(rows, keys)
                if keys
                else _repartition_for_write(rows, time)
            )
        if keys:
            rows = rows.selectExpr("*", f"{_build_bucket_sql(table)} AS _bucket").hint(
                "rebalance", "_bucket"
            )
            rows = rows.sortWithinPartitions("_bucket", *keys)
        elif time:
            rows = rows.sortWithinPartitions(time)

        zone = self._base.zone
        folder = f"{name}/{self._next.version:08d}-{uuid.uuid4().hex[:8]}"
        write_options = {
            "partitionBy": "_bucket" if keys else None,
            **FORMAT_OPTIONS[self._format],
        }
        rows.write.save(f"{zone.path}/{folder}", self._format, **write_options)
        buckets = (
            list_subfolder_names(zone.spark, f"{zone.path}/{folder}") if keys else []
        )
        return [
            *retained_parts,
            {"folder": folder, "generation": generation, "buckets": buckets},
        ]


def _repartition_for_write(rows: DataFrame, time: str | None) -> DataFrame:
    return rows.repartitionByRange(time) if time else rows.hint("rebalance")


def _build_bucket_sql(table: Document) -> str:
    """Build the SQL for a row's bucket ID. The key is cast to its stored type because the hash is type-dependent."""
    key_field = StructType.fromJson(table["schema"])[table["keys"][0]]
    return f"pmod(xxhash64(CAST({key_field.name} AS {key_field.dataType.simpleString()})), {table['n_buckets']})"


def _get_input_file_signatures(external_files: ExternalFiles) -> dict[str, str]:
    """Return the signatures of only the files that ``external_files.rows`` reads."""
    input_paths = {
        unquote(urlparse(file).path) for file in external_files.rows.inputFiles()
    }
    signatures = get_file_signatures(
        external_files.rows.sparkSession, external_files.path
    )
    return {
        file: sig
        for file, sig in signatures.items()
        if re.sub(r"^\w+:(//[^/]*)?", "", file) in input_paths
    }


def _get_verified_files(spark: SparkSession, table: Document) -> list[str]:
    """Verify that an external table's files are unchanged and return their paths with glob characters escaped."""
    if (
        changed_files := table["stamps"].items()
        - get_file_signatures(spark, table["source"]).items()
    ):
        raise ArtifactNotFoundError(
            f"{min(changed_files)[0]} has been changed or removed since it was loaded"
        )
    return [re.sub(r"[][{}*?\\]", r"\\\g<0>", file) for file in table["stamps"]]


def _get_latest_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY _version DESC) AS _age"
    return rows.selectExpr("*", row_number_sql).filter("_age = 1").drop("_age")


class Lake:
    """The root folder where jobs store their zones, reports, models and published slates."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = to_absolute_path(spark, root)

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Lake:
        """Create an empty lake in the session's shared scratch storage."""
        return cls(spark, new_scratch_path(spark, label))

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def zone(self, name: str) -> Zone:
        return Zone(self.spark, self.path(name))

    def journal(self, name: str) -> VersionLog:
        return VersionLog(self.spark, self.path(name))

    def report(self, name: str) -> VersionLog:
        return self.journal(f"reports/{name}")
