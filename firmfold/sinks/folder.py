"""A versioned folder of job outputs with atomic commits.

Spark writes each output to a new subfolder, called a *part*. A small versioned manifest then lists the
current parts, and readers use the latest manifest. As a result, a failed job leaves the previous outputs
intact, reruns create no duplicates, and nothing is ever overwritten or deleted.
Each folder supports only one writer at a time.
"""

import copy
import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, closing, contextmanager
from dataclasses import asdict, dataclass, field, fields
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmfold.errors import ConcurrentCommitError, InputError
from firmfold.functions.literals import sql_name, timestamp_ntz_literal
from firmfold.operators.grouping import skew_safe_join, filter_with_key_pushdown
from firmfold.runtime import PARQUET_CODEC, stage_as_bucketed_table, cached
from firmfold.sinks.named import PARTITION_COLUMN, NamedTable

# Upserts and appends write only the incoming rows. Above this many parts, the smaller ones are compacted.
MAX_PARTS = 32

# Up to this size, joining the full table is faster than first looking up the keys in a batch.
SMALL_TABLE_BYTES = 64 * 2**20

# JSON timestamps default to millisecond precision. The fastest gzip level is enough to compress repeated field names.
JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "zlib.compress.level": "BEST_SPEED",
}

_COMPRESSION_OPTIONS = {
    "parquet": {"compression": PARQUET_CODEC},
    "json": {"compression": "gzip"},
}

# Key lookups read entire row groups, so searchable tables use small ones.
ROW_GROUP_ROWS = 16_384
# Keep the false positive rate low: each row group's Bloom filter may be probed with thousands of keys.
_BLOOM_FILTER_FPP = 1e-5


@dataclass
class _OutputEntry:
    """Manifest entry for an output: its parts and their sizes in bytes, oldest first, plus any table metadata."""

    parts: dict[str, int] = field(default_factory=dict)
    schema: dict[str, Any] | None = None
    keys: list[str] = field(default_factory=list)
    partition_by: list[str] = field(default_factory=list)
    file_format: str = "parquet"
    searchable: bool = False
    stamped_at: str | None = None
    sql_name: str | None = None
    parts_with_key_list: list[str] = field(default_factory=list)
    row_group_rows: int | None = None

    def search_options(self) -> dict[str, Any]:
        """Return Parquet write options that enable row group skipping via a Bloom filter on the first key column."""
        return {
            "parquet.block.row.count.limit": ROW_GROUP_ROWS,
            f"parquet.bloom.filter.expected.ndv#{self.keys[0]}": ROW_GROUP_ROWS,
            f"parquet.bloom.filter.fpp#{self.keys[0]}": _BLOOM_FILTER_FPP,
        }


@dataclass
class _Manifest:
    version: int = 0
    batch: int | str | None = None
    outputs: dict[str, _OutputEntry] = field(default_factory=dict)
    report: dict[str, Any] = field(default_factory=dict)


class Snapshot:
    """A view of the outputs listed in one manifest."""

    def __init__(self, spark: SparkSession, root: str, manifest: _Manifest):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._manifest = manifest
        self._as_path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._as_path(self.root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def version(self) -> int:
        """The commit version of this snapshot."""
        return self._manifest.version

    @property
    def report(self) -> dict[str, Any]:
        """The metrics and check results that jobs recorded with their outputs."""
        return self._manifest.report

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._manifest.outputs))

    def paths(self, name: str) -> list[str]:
        """Return the paths of an output's parts, oldest first."""
        return [
            f"{self.root}/{name}/{PARTITION_COLUMN}={part}"
            for part in self._manifest.outputs[name].parts
        ]

    def path(self, name: str) -> str:
        """Return the path of a single-part output, such as an export."""
        return self.paths(name)[-1]

    def table(self, name: str) -> DataFrame:
        """Return a table's current rows, taking each key's rows from its latest upsert."""
        return self._current_rows(name, 0)

    def _read(self, name: str, paths: list[str]) -> DataFrame:
        """Read all rows from the given parts of a table, including the partition column that identifies the part."""
        output = self._manifest.outputs[name]
        schema = StructType.fromJson(output.schema).add(PARTITION_COLUMN, "string")
        if not paths:
            return self.spark.createDataFrame(
                to_arrow_schema(schema).empty_table(), schema
            )
        return self.spark.read.load(
            paths, output.file_format, schema, basePath=f"{self.root}/{name}"
        )

    def _current_rows(self, name: str, start_index: int) -> DataFrame:
        output = self._manifest.outputs[name]
        df = self._read(name, self.paths(name)[start_index:])
        parts = list(output.parts)[start_index:]
        if output.stamped_at and len(parts) > 1:
            df = _get_latest_records(df, output.keys, parts[0])
        elif output.keys and len(parts) > 1:
            latest_parts_df = (
                df.where(F.col(PARTITION_COLUMN) > parts[0])
                .groupBy(*output.keys)
                .agg(F.max(PARTITION_COLUMN).alias("_newest"))
            )
            df = skew_safe_join(df, latest_parts_df, output.keys).where(
                F.col(PARTITION_COLUMN) == F.coalesce("_newest", PARTITION_COLUMN)
            )
        return df.selectExpr(*map(sql_name, StructType.fromJson(output.schema).names))

    def _named(self, name: str, known_as: str) -> NamedTable:
        location = self._files.makeQualified(self._as_path(f"{self.root}/{name}"))
        return NamedTable(self.spark, known_as, location.toString())


def _get_latest_records(
    versions_df: DataFrame, keys: list[str], oldest_part: str
) -> DataFrame:
    """Return the latest record per key, keeping its earliest ``created_at``. Assumes one row per key in each part."""
    updated_keys_df = versions_df.where(F.col(PARTITION_COLUMN) > oldest_part).select(
        *keys
    )
    key_window = Window.partitionBy(*keys)
    recency_rank = F.row_number().over(
        key_window.orderBy(F.desc("updated_at"), F.desc(PARTITION_COLUMN))
    )
    ranked_df = versions_df.join(updated_keys_df, keys, "left_semi").withColumns(
        {"created_at": F.min("created_at").over(key_window), "_age": recency_rank}
    )
    unchanged_df = versions_df.where(F.col(PARTITION_COLUMN) == oldest_part).join(
        updated_keys_df, keys, "left_anti"
    )
    return unchanged_df.unionByName(ranked_df.where("_age = 1").drop("_age"))


class Transaction(Snapshot):
    """A pending set of changes to the outputs. Reads within the transaction see its uncommitted writes."""

    def __init__(self, spark: SparkSession, root: str, manifest: _Manifest):
        super().__init__(spark, root, manifest)
        self._last_added: dict[str, str] = {}

    def new_path(self, name: str) -> str:
        """Allocate an unused path whose contents will replace the named output."""
        self._manifest.outputs[name] = _OutputEntry()
        self._new_part(name)
        return self.path(name)

    def create(
        self,
        name: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        searchable: bool = False,
    ) -> None:
        """Create an empty table if it does not exist. Partition columns must come last.

        A ``searchable`` table is sorted by key, so a ``merge`` or a filter on its first key column skips most data.
        """
        schema_json = (
            (StructType.fromDDL(schema) if isinstance(schema, str) else schema)
            .toNullable()
            .jsonValue()
        )
        output = _OutputEntry(
            {}, schema_json, list(keys), list(partition_by), file_format, searchable
        )
        self._manifest.outputs.setdefault(name, output)

    def start_over(
        self,
        name: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> None:
        """Create or replace a table, leaving it empty. An exposed table keeps its SQL name and cannot change schema."""
        previous_output = self._manifest.outputs.pop(name, _OutputEntry())
        self.create(name, schema, keys, partition_by)
        if previous_output.sql_name:
            if self._manifest.outputs[name].schema != previous_output.schema:
                raise InputError(
                    f"the columns of {previous_output.sql_name} can't change"
                )
            self.expose(name, previous_output.sql_name)

    def replace(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        row_group_rows: int | None = None,
    ) -> None:
        """Overwrite the table with ``rows``. Tasks read entire row groups, so lower ``row_group_rows`` for large rows."""
        self.start_over(name, rows.schema, keys, partition_by)
        self._manifest.outputs[name].row_group_rows = row_group_rows
        self._write_part(name, rows)

    def replace_bucketed(
        self, name: str, rows: DataFrame, bucket_by: Sequence[str], buckets: int
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return it bucketed, so downstream steps can avoid a shuffle."""
        self.start_over(name, rows.schema)
        part = self._new_part(name)
        bucketed_df = stage_as_bucketed_table(rows, bucket_by, buckets, self.path(name))
        self._manifest.outputs[name].parts[part] = self._newest_bytes(name)
        return bucketed_df

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows to a table without keys."""
        self.upsert(name, rows, keys=())

    def upsert(self, name: str, rows: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``rows``, replacing all existing rows with matching keys and keeping the rest. Keys must be non-null."""
        self.create(name, rows.schema, keys)
        self._write_part(name, rows)
        self._last_added[name] = self.path(name)
        if len(self.paths(name)) > MAX_PARTS:
            self._join_up(name)

    def upsert_stamped(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        now: date,
        late: bool = False,
    ) -> None:
        """Upsert one row per key, adding ``created_at`` and ``updated_at``. Each key keeps its earliest ``created_at``.

        Existing data is not read, so the cost depends only on the incoming rows: versions are deduplicated
        on read or during compaction. If ``late`` is set, rows do not replace records updated after ``now``.
        Otherwise they always replace existing records and are never timestamped before a previous upsert.
        """
        batch_ts = datetime.fromisoformat(now.isoformat())
        previous_ts = self._manifest.outputs[name].stamped_at if name in self else None
        latest_ts = (
            max(batch_ts, datetime.fromisoformat(previous_ts))
            if previous_ts
            else batch_ts
        )
        timestamped_df = rows.withColumns(
            dict.fromkeys(
                ["created_at", "updated_at"],
                timestamp_ntz_literal(batch_ts if late else latest_ts),
            )
        )
        self.create(name, timestamped_df.schema, keys, searchable=True)
        self._manifest.outputs[name].stamped_at = latest_ts.isoformat()
        self.upsert(name, timestamped_df, keys)

    def merge(
        self,
        name: str,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        *columns: str,
    ) -> None:
        """Join ``rows``, one per key, to an existing table, apply ``merge_fn`` and upsert the result.

        ``merge_fn`` receives the rows with a ``stored`` struct holding ``columns`` from the matching row, or null
        for a new key. On a large searchable table, a small batch reads only the row groups containing its keys.
        """
        output = self._manifest.outputs[name]
        with ExitStack() as stack:
            if sum(output.parts.values()) > SMALL_TABLE_BYTES:
                lookup_df = stack.enter_context(cached(rows))
                versions_df = filter_with_key_pushdown(
                    self._read(name, self._paths_with(name, lookup_df)),
                    lookup_df,
                    output.keys[0],
                )
            else:
                versions_df = self._read(name, self.paths(name))
            existing_df = versions_df.groupBy(*output.keys).agg(
                F.max_by(F.struct(*columns), PARTITION_COLUMN).alias("stored")
            )
            self.upsert(
                name, merge_fn(rows.join(existing_df, output.keys, "left")), output.keys
            )

    def expose(self, name: str, known_as: str) -> None:
        """Expose an existing table's current rows as the catalog view ``known_as``, starting with this commit."""
        output = self._manifest.outputs[name]
        if (
            output.partition_by
            or output.schema is None
            or output.file_format != "parquet"
        ):
            raise InputError(f"'{name}' is not a Parquet table without partitions")
        if output.sql_name not in (None, known_as):
            raise InputError(f"'{name}' is already known as {output.sql_name}")
        self._named(name, known_as).require_free()
        output.sql_name = known_as

    def last_added(self, name: str) -> DataFrame:
        """Read back the rows written by this transaction's most recent upsert or append to a table."""
        return self._read(name, [self._last_added[name]]).drop(PARTITION_COLUMN)

    def _new_part(self, name: str) -> str:
        parts = self._manifest.outputs[name].parts
        part = f"v{self.version:010d}.{len(parts):06d}.{uuid.uuid4().hex[:12]}"
        parts[part] = 0
        return part

    def _newest_bytes(self, name: str) -> int:
        return self._files.getContentSummary(self._as_path(self.path(name))).getLength()

    def _write_part(self, name: str, rows: DataFrame) -> None:
        output = self._manifest.outputs[name]
        expected_schema = StructType.fromJson(output.schema).simpleString()
        if expected_schema != rows.schema.simpleString():
            raise InputError(f"rows for '{name}' must be {expected_schema}")
        part = self._new_part(name)
        options = JSON_OPTIONS | _COMPRESSION_OPTIONS.get(output.file_format, {})
        if output.row_group_rows:
            options["parquet.block.row.count.limit"] = output.row_group_rows
        if output.searchable:
            rows = rows.sortWithinPartitions(*output.partition_by, *output.keys)
            options = output.search_options()
        rows.write.partitionBy(*output.partition_by).save(
            self.path(name), output.file_format, **options
        )
        output.parts[part] = self._newest_bytes(name)
        is_merge_target = (
            output.searchable and not output.stamped_at and not output.partition_by
        )
        if is_merge_target and output.parts[part] * MAX_PARTS > SMALL_TABLE_BYTES:
            self._list_keys(name, part)

    def _key_list(self, name: str, part: str) -> str:
        return f"{self.root}/{name}.keys/{part}"

    def _list_keys(self, name: str, part: str) -> None:
        """Index the latest part's files by the first key column. Probing the files directly costs a read per row group."""
        output = self._manifest.outputs[name]
        file_path = F.concat_ws("/", PARTITION_COLUMN, "_metadata.file_name").alias(
            PARTITION_COLUMN
        )
        index_df = (
            self._read(name, [self.path(name)])
            .select(output.keys[0], file_path)
            .distinct()
        )
        writer = index_df.sortWithinPartitions(output.keys[0]).write.options(
            **output.search_options()
        )
        writer.parquet(self._key_list(name, part))
        output.parts_with_key_list = [
            part_id
            for part_id in output.parts
            if part_id in (*output.parts_with_key_list, part)
        ]

    def _paths_with(self, name: str, lookup_df: DataFrame) -> list[str]:
        """Return the paths of all unindexed parts, plus indexed files that match ``lookup_df`` on the first key column."""
        output = self._manifest.outputs[name]
        relative_paths = [
            part for part in output.parts if part not in output.parts_with_key_list
        ]
        if index_paths := [
            self._key_list(name, part)
            for part in output.parts
            if part in output.parts_with_key_list
        ]:
            matched_df = filter_with_key_pushdown(
                self.spark.read.parquet(*index_paths), lookup_df, output.keys[0]
            )
            relative_paths += [
                file_path
                for (file_path,) in matched_df.select(PARTITION_COLUMN)
                .distinct()
                .collect()
            ]
        return [
            f"{self.root}/{name}/{PARTITION_COLUMN}={relative_path}"
            for relative_path in relative_paths
        ]

    def _join_up(self, name: str) -> None:
        """Compact the most recent parts into one, skipping old parts that are larger than all later parts combined."""
        output = self._manifest.outputs[name]
        sizes = list(output.parts.values())
        start_index = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        compacted_df = self._current_rows(name, start_index)
        output.parts = dict(list(output.parts.items())[:start_index])
        self._write_part(name, compacted_df)


class OutputFolder(Snapshot):
    """The committed outputs under ``root``, on any file system that Spark can write to.

    Reads see the snapshot that was current when it was opened, or an earlier ``version``, plus its own commits.
    """

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        super().__init__(spark, root, _Manifest())
        self._attached: dict[str, _OutputEntry] = {}
        version_glob = "*" if version is None else f"{version:010d}"
        manifest_files = self._files.globStatus(
            self._as_path(f"{self.root}/commits/{version_glob}.json")
        )
        if manifest_files:
            with closing(
                self._files.open(manifest_files[len(manifest_files) - 1].getPath())
            ) as stream:
                manifest_data = json.loads(bytes(stream.readAllBytes()))
            outputs = {
                name: _OutputEntry(
                    **{
                        f.name: output[f.name]
                        for f in fields(_OutputEntry)
                        if f.name in output
                    }
                )
                for name, output in manifest_data.pop("outputs").items()
            }
            self._manifest = _Manifest(**manifest_data, outputs=outputs)
        elif version is not None:
            raise InputError(f"{self.root} has no version {version}")

    def has_batch(self, batch_id: int | str) -> bool:
        """Return whether this batch or a later one has been committed. Batch IDs must increase monotonically."""
        return self._manifest.batch is not None and batch_id <= self._manifest.batch

    def attach(self) -> None:
        """Create or refresh the catalog views of all exposed tables for this snapshot, without writing to the folder.

        Commits do this automatically. Call it explicitly from an application that doesn't share the writer's metastore.
        """
        self._attached.clear()
        self._attach_changed()

    def _attach_changed(self) -> None:
        """Refresh only the views whose tables have changed, since defining a wide view is expensive."""
        for name, output in self._manifest.outputs.items():
            if output.sql_name and output != self._attached.get(name):
                view_args = (
                    StructType.fromJson(output.schema),
                    list(output.parts),
                    output.keys,
                    bool(output.stamped_at),
                )
                self._named(name, output.sql_name).show(*view_args)
                self._attached[name] = output

    @contextmanager
    def commit(self, batch_id: int | str | None = None) -> Iterator[Transaction]:
        """Yield a transaction and commit its writes atomically, unless the block raises."""
        manifest = copy.deepcopy(self._manifest)
        manifest.version += 1
        if batch_id is not None:
            manifest.batch = batch_id
        yield Transaction(self.spark, self.root, manifest)
        self._publish(manifest)
        self._attach_changed()

    def _publish(self, manifest: _Manifest) -> None:
        temp_path = self._as_path(f"{self.root}/commits/{uuid.uuid4().hex}.draft")
        final_path = self._as_path(f"{self.root}/commits/{manifest.version:010d}.json")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(json.dumps(asdict(manifest)).encode())
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise ConcurrentCommitError(
                f"version {manifest.version} of {self.root} already exists"
            )
        self._manifest = manifest
