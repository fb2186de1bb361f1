"""Read and write web archives (WARC 1.1), storing duplicate payloads once and other captures as revisit records.

Each record is a row matching ``RECORD_SCHEMA``. All I/O uses Spark's built-in file sources, so
archives can live on any storage Spark supports and task retries do not leave duplicate output.
"""

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partial, reduce
from itertools import islice
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmfold.llm.frames import LookupTable, nest_columns, unnest_columns
from firmfold.llm.tasks import SLICE_ROWS, slice_batches
from firmfold.llm.text import to_utf8_bytes
from firmfold.operators.grouping import skew_safe_join

MIN_REVISIT_BYTES = 1000
RECORDS_PER_ARCHIVE = 10_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = (
    "record_type string, record_id string, date string, target_uri string, page_id bigint, payload_digest string,"
    " refers_to_id string, refers_to_uri string, refers_to_date string, http_headers binary, payload binary"
)

# Maps each column to its WARC header field. Page-Id is an extension that other readers ignore.
_WARC_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "page_id": "Page-Id",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to_id": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
}
_COLUMNS = [*_WARC_HEADER_FIELDS, "http_headers", "payload"]
_BLANK_LINE = b"\r\n\r\n"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_COMPRESSION_LEVEL = 4
# Object stores implement rename as a copy, so run renames concurrently.
_MAX_CONCURRENT_RENAMES = 32


def _record_id(*key_columns: Column | str) -> Column:
    """Build a deterministic, name-based UUID so that a retried task writes the same record."""
    key_hash = F.sha1(F.to_json(F.struct(*key_columns)))
    return F.regexp_replace(
        key_hash, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-5$3-8$4-$5>"
    )


def build_response_records(
    pages: DataFrame, fetched_at: datetime = datetime(1970, 1, 1)
) -> DataFrame:
    """Build one response record per page, dated ``fetched_at`` (UTC), with UTF-8 encoded ``html`` as the payload.

    A null ``html`` becomes an empty payload and a null ``url`` becomes ``about:blank``. Duplicate rows
    produce identical records.
    """
    payload = to_utf8_bytes("html")
    header_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    records = pages.select(
        F.lit("response").alias("record_type"),
        F.lit(f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        F.coalesce("url", F.lit("about:blank")).alias("target_uri"),
        F.col("page_id").cast("bigint"),
        F.sha1(payload).alias("payload_digest"),
        *(
            F.lit(None).cast("string").alias(name)
            for name in _WARC_HEADER_FIELDS
            if name.startswith("refers_to")
        ),
        F.format_string(header_template, F.octet_length(payload))
        .cast("binary")
        .alias("http_headers"),
        payload.alias("payload"),
    )
    record_id = _record_id("page_id", "target_uri", "date", "payload_digest")
    return records.withColumn("record_id", record_id).select(*_COLUMNS)


def deduplicate(records: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Keep one response per payload of at least ``min_bytes`` and convert the duplicates to revisit records.

    The response with the largest ``page_id`` is kept; null ids rank last and the larger record id breaks
    ties. Exact duplicates of that record are also kept. A new revisit keeps its HTTP headers, drops its
    payload and gets a new id; existing revisits are updated to refer to the kept response. Payloads with
    a SHA-1 collision are left unchanged. Only the columns in ``RECORD_SCHEMA`` are returned.

    Only headers are grouped by digest. Payloads are shuffled only if there are too many duplicate
    digests to broadcast.
    """
    capture = F.struct("page_id", "record_id", "target_uri", "date")
    responses = records.where(
        (F.col("record_type") == "response") & (F.octet_length("payload") >= min_bytes)
    )
    headers = responses.select(
        "payload_digest",
        capture.alias("capture"),
        F.sha2("payload", 256).alias("proof"),
    )
    digest_groups = headers.groupBy("payload_digest").agg(
        F.max("capture").alias("original"),
        ((F.count("*") > 1) & (F.min("proof") == F.max("proof"))).alias("repeated"),
    )
    originals = LookupTable(
        digest_groups.where("repeated").drop("repeated"), ["payload_digest"]
    )
    joined = originals.join_to(records.select(*_COLUMNS))

    is_duplicate = F.col("original.record_id") != F.col("record_id")
    revisit_id = _record_id(
        "record_id", F.col("original.record_id").alias("refers_to_id")
    )
    revisit_columns = {
        "record_type": F.lit("revisit"),
        "record_id": F.when(F.col("record_type") == "response", revisit_id).otherwise(
            F.col("record_id")
        ),
        "refers_to_id": F.col("original.record_id"),
        "refers_to_uri": F.col("original.target_uri"),
        "refers_to_date": F.col("original.date"),
        "payload": F.lit(b""),
    }
    updates = {
        name: F.when(is_duplicate, value).otherwise(F.col(name))
        for name, value in revisit_columns.items()
    }
    return joined.withColumns(updates).select(*_COLUMNS)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its response, adding ``refers_to`` (the response's ``page_id``) and ``resolved``.

    The ``payload`` and ``payload_bytes`` columns, if present, are restored from the response, or set to
    null if the response is missing. A revisit without a ``refers_to_id`` is matched on digest alone. All
    other columns are preserved, and duplicate rows are each resolved.
    """
    payload_columns = [
        name for name in ("payload", "payload_bytes") if name in records.columns
    ]
    nested = nest_columns(
        records,
        digest=F.col("payload_digest"),
        is_revisit=F.col("record_type").eqNullSafe("revisit"),
    )
    responses = nested.where("NOT is_revisit")
    original = F.struct(
        "row.page_id", *(f"row.{name}" for name in payload_columns)
    ).alias("original")
    candidates = responses.select(
        "digest",
        F.explode(F.array("row.record_id", F.lit(""))).alias("named"),
        original,
    )
    revisits = nested.where("is_revisit").withColumn(
        "named", F.coalesce("row.refers_to_id", F.lit(""))
    )

    join_keys = ["digest", "named"]
    revisit_keys = LookupTable(revisits.select(*join_keys).distinct(), join_keys)
    originals = (
        revisit_keys.join_to(candidates, "left_semi")
        .groupBy(*join_keys)
        .agg(F.max("original").alias("original"))
    )
    restored_row = reduce(
        lambda row, name: row.withField(name, F.col("original")[name]),
        payload_columns,
        F.col("row"),
    )
    resolved = skew_safe_join(revisits, originals, join_keys).select(
        restored_row, "original.page_id", F.isnotnull("original")
    )
    response_rows = responses.selectExpr(
        "row", "bigint(NULL) AS refers_to", "true AS resolved"
    )
    return unnest_columns(response_rows.union(resolved), "refers_to", "resolved")


def _format_sha1_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def _to_gzip_member(record: dict) -> bytes:
    """Serialize a record as a standalone gzip member, recomputing its content length and block digest."""
    block = (record["http_headers"] or b"") + (record["payload"] or b"")
    values = record | {
        name: record[name] and quote(record[name], _URI_SAFE_CHARS)
        for name in ("target_uri", "refers_to_uri")
    }
    if (digest := record["payload_digest"]) and ":" not in digest:
        values["payload_digest"] = _format_sha1_digest(bytes.fromhex(digest))
    fields = {field: values[name] for name, field in _WARC_HEADER_FIELDS.items()} | {
        "WARC-Profile": REVISIT_PROFILE if record["record_type"] == "revisit" else None,
        "WARC-Block-Digest": _format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Type": (
            "application/http; msgtype=response"
            if record["http_headers"]
            else "application/octet-stream"
        ),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{field}: {value}"
                for field, value in fields.items()
                if value is not None
            ),
        ]
    )
    return gzip.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, _COMPRESSION_LEVEL, mtime=0
    )


def _serialize_record_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Serialize records as gzip members without the final zero byte, which the text writer restores as ``lineSep``.

    That byte is the most significant byte of the record's uncompressed length. If it is nonzero, an
    empty member is appended first so that the output still ends in zero.
    """
    empty_member = gzip.compress(b"", mtime=0)
    for batch in slice_batches(batches):
        members = (
            member + empty_member if member[-1] else member
            for member in map(_to_gzip_member, batch.to_pylist())
        )
        yield pa.record_batch({"member": [member[:-1] for member in members]})


def write_archives(
    records: DataFrame,
    path: str,
    records_per_archive: int = RECORDS_PER_ARCHIVE,
    rename: bool = True,
) -> None:
    """Write records as gzipped archives without a shuffle. The output directory must not exist yet.

    The output is complete once Spark commits its ``part-*.txt`` files, which ``read_archives`` can read
    directly. ``rename`` changes the extension to ``.warc.gz`` for other tools, but costs a copy on object stores.
    """
    members = records.select(*_COLUMNS).mapInArrow(
        _serialize_record_batches, "member binary"
    )
    writer = members.select(F.col("member").cast("string")).write.option(
        "maxRecordsPerFile", records_per_archive
    )
    writer.text(path, compression="none", lineSep="\0")
    if rename:
        _rename_part_files(records.sparkSession, path)


def _rename_part_files(spark: SparkSession, path: str) -> None:
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(path).getFileSystem(sc._jsc.hadoopConfiguration())

    def rename_file(status) -> None:
        name = status.getPath().getName()
        if name.endswith(".txt") and not fs.rename(
            status.getPath(), hadoop_path(path, f"{name[:-4]}.warc.gz")
        ):
            raise OSError(f"could not give {name} in {path} its extension")

    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename_file, fs.listStatus(hadoop_path(path))))


def _iter_raw_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a record doesn't start with a WARC version")
        fields, name = {}, ""
        while (header_line := stream.readline().decode(errors="replace")).strip():
            if header_line[0] in " \t":
                fields[name] += f" {header_line.strip()}"
            else:
                name, _, value = header_line.partition(":")
                fields[name := name.lower()] = value.strip()
        block = stream.read(length := int(fields["content-length"]))
        if len(block) != length:
            raise ValueError("a record is cut off")
        yield fields, block


def _parse_record(fields: dict[str, str], block: bytes) -> dict:
    record = {
        name: fields.get(field.lower()) for name, field in _WARC_HEADER_FIELDS.items()
    }
    headers, separator, payload = (
        block.partition(_BLANK_LINE)
        if block.startswith(b"HTTP/")
        else (b"", b"", block)
    )
    algorithm, _, digest = (record["payload_digest"] or "").lower().partition(":")
    if record["record_type"] == "response":
        record["payload_digest"] = hashlib.sha1(payload).hexdigest()
    elif algorithm == "sha1":
        record["payload_digest"] = (
            base64.b32decode(digest, casefold=True).hex()
            if len(digest) == 32
            else digest
        )
    page_id = record["page_id"] and int(record["page_id"])
    return record | {
        "page_id": page_id,
        "http_headers": headers + separator,
        "payload": payload,
        "payload_bytes": len(payload),
    }


def _parse_archive_files(
    files: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in files:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            raw_records = _iter_raw_records(
                gzip.GzipFile(fileobj=stream)
                if stream.peek(2).startswith(b"\x1f\x8b")
                else stream
            )
            records = (
                _parse_record(*raw)
                for raw in raw_records
                if raw[0].get("warc-type") in ("response", "revisit")
            )
            try:
                while rows := list(islice(records, SLICE_ROWS)):
                    yield pa.RecordBatch.from_pylist(rows, schema)
            except (ValueError, KeyError, EOFError, OSError) as error:
                raise ValueError(f"the archive {path} is damaged: {error!r}") from error


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the response and revisit records from a directory of archives, adding ``payload_bytes``.

    Reads ``.warc`` and ``.warc.gz`` files, plus part files that ``write_archives`` has not renamed.
    A response's length and digest are computed from the bytes read. Other record types are skipped, and
    a corrupt archive fails the job. A task holds one compressed file in memory, which Spark limits to 2 GB.
    """
    full_schema = StructType.fromDDL(f"{RECORD_SCHEMA}, payload_bytes bigint")
    schema = StructType(
        [
            field
            for field in full_schema
            if payloads or field.name not in ("payload", "http_headers")
        ]
    )
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "{*.warc,*.warc.gz,part-*.txt}")
        .load(path)
    )
    return files.select("path", "content").mapInArrow(
        partial(_parse_archive_files, schema=to_arrow_schema(schema)), schema
    )
