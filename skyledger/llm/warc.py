"""Read and write WARC archives as chunked DataFrames, so no task loads a whole oversized record.

Each record spans one or more rows with its ``record_id``, a zero-based ``chunk_no``, ``is_last``,
the WARC ``header``, an optional ``http_header``, and a payload slice in ``data``. Rows read from
archives also carry the cumulative ``payload_bytes`` and ``payload_digest``, so a record's last row
describes the full payload without an aggregation.

Archives can be stored on any filesystem that both Spark and ``pyarrow.fs`` can access.
"""

from collections.abc import Iterator
from datetime import UTC, datetime
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    encode,
    explode,
    greatest,
    length,
    lit,
    lpad,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    sequence,
    sha1,
    substring,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.llm import warc_files
from skyledger.llm.sieve import bloom_filter_join
from skyledger.llm.tasks import limit_arrow_batch_size
from skyledger.operators.joins import lookup_join
from skyledger.scratch import materialize, materialize_with_count
from skyledger.session import get_shuffle_partitions

CHUNK_BYTES = 1 << 20
PAGE_ID_FIELD = "X-Page-ID"

# Standard WARC profile for revisit records identified by payload digest.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 8 << 20
_CHUNK_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "chunk_no": pa.int32(),
        "is_last": pa.bool_(),
        "header": pa.string(),
        "http_header": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "data": pa.binary(),
        "error": pa.string(),
    }
)


def build_page_chunks(
    pages: DataFrame,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build one chunked WARC record per row of ``pages`` (``page_id``, ``url``, ``html``).

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest ``page_id``
    becomes a response, and the others become revisits that refer to it and store no payload. Null
    HTML becomes an empty payload, a null URL becomes ``about:blank``, and line breaks, tabs and
    spaces in URLs are percent-encoded. Rows with the same ID and HTML produce duplicate records.
    A row with a null ID is always a response.
    """
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select(
        "page_id", "url", payload.alias("payload"), sha1(payload).alias("sha1")
    )
    duplicates, duplicate_count = materialize_with_count(
        pages.where(length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("latest"))
        .where(col("original") < col("latest"))
        .drop("latest")
    )
    pages_with_original = bloom_filter_join(
        pages, duplicates, "sha1", "left", duplicate_count, hot_keys=True
    )
    records = _build_page_records(pages_with_original, captured_at or datetime.now(UTC))
    last_chunk_no = greatest(
        ceil(length("payload") / chunk_bytes).cast("int") - 1, lit(0)
    )
    return records.withColumn(
        "chunk_no", explode(sequence(lit(0), last_chunk_no))
    ).select(
        "record_id",
        "chunk_no",
        (col("chunk_no") == last_chunk_no).alias("is_last"),
        "header",
        "http_header",
        substring("payload", col("chunk_no") * chunk_bytes + 1, chunk_bytes).alias(
            "data"
        ),
    )


def write_chunks(
    chunks: DataFrame, output_dir: str, archive_bytes: int = 1 << 30
) -> DataFrame:
    """Write ``chunks`` to new ``.warc.gz`` files; return their ``path``, ``records`` and ``bytes``.

    Files roll over at the first record boundary after reaching ``archive_bytes``. A record's chunks
    must be consecutive within one partition, as returned by :func:`build_page_chunks` and
    :func:`read_chunks`. After a shuffle, repartition by ``record_id`` and sort by ``record_id`` and
    ``chunk_no``. Existing files in ``output_dir`` are not modified.
    """
    prefix = f"{output_dir.rstrip('/')}/{uuid4().hex}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            tuple(cell.as_py() for cell in row)
            for batch in batches
            for row in zip(*batch)
        )
        partition_prefix = f"{prefix}-{TaskContext.get().partitionId():05d}"
        for path, record_count, file_bytes in warc_files.write_archives(
            rows, partition_prefix, archive_bytes
        ):
            yield pa.record_batch(
                {"path": [path], "records": [record_count], "bytes": [file_bytes]}
            )

    limit_arrow_batch_size(chunks.sparkSession)
    headers = concat(
        concat("header", lit("\r\n\r\n")).cast("binary"),
        encode(coalesce("http_header", lit("")), "ISO-8859-1"),
    )
    rows = chunks.select(
        when(col("chunk_no") == 0, headers).alias("head"), "data", "is_last"
    )
    return materialize(
        rows.mapInArrow(write_partition, "path string, records long, bytes long")
    )


def list_archives(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list the ``path`` of every plain or compressed archive under ``directory``."""
    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.warc{,.gz,.zst}"}
    return spark.read.load(directory, "binaryFile", **options).select("path")


def read_chunks(
    archives: DataFrame, chunk_bytes: int = CHUNK_BYTES, strict: bool = True
) -> DataFrame:
    """Read the archive at each ``path`` into chunks, recording the source path in ``archive``.

    A record with an empty payload yields one empty chunk. A truncated or malformed archive fails
    the job, with its path in the error. With ``strict=False`` it instead yields the chunks before
    the corruption, followed by one row with the ``error``; a truncated record has no last chunk.
    """

    def to_record_batch(chunks: list[warc_files.Chunk]) -> pa.RecordBatch:
        return pa.record_batch(list(zip(*chunks)), schema=_CHUNK_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for chunk in warc_files.read_archive(path, chunk_bytes, strict):
                buffer.append(chunk)
                buffered_bytes += len(chunk.data) + len(chunk.header)
                if buffered_bytes >= _BATCH_BYTES:
                    yield to_record_batch(buffer)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield to_record_batch(buffer)

    paths = archives.select("path").repartition(
        get_shuffle_partitions(archives.sparkSession)
    )
    return paths.mapInArrow(read_partition, from_arrow_schema(_CHUNK_SCHEMA))


def describe_records(chunks: DataFrame) -> DataFrame:
    """Return the ID, ``record_type``, ``header``, payload length and digest of each record read.

    A revisit inherits the computed length and digest of the record it refers to, along with that
    record's header as ``original_header``. All three are null if that record is not in ``chunks``.
    ``is_intact`` is true if the computed and declared digests match, and null if either is missing.
    """
    records = materialize(
        chunks.where("is_last").select(
            "record_id",
            header_field("WARC-Type").alias("record_type"),
            header_field("WARC-Refers-To").alias("refers_to"),
            "header",
            "payload_bytes",
            "payload_digest",
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    full_records = records.where(~is_revisit)
    revisits = records.where(is_revisit)
    referenced_ids = revisits.select(col("refers_to").alias("record_id")).distinct()
    originals = materialize(
        lookup_join(
            full_records, referenced_ids, ["record_id"], "left_semi", hot_keys=False
        )
        .select("record_id", "header", "payload_bytes", "payload_digest")
        .withColumnsRenamed({"record_id": "refers_to", "header": "original_header"})
        .dropDuplicates(["refers_to"])
    )
    resolved_revisits = lookup_join(
        revisits.drop("payload_bytes", "payload_digest"), originals, ["refers_to"]
    )
    computed_digest = concat(lit("sha1:"), "payload_digest")
    return (
        full_records.unionByName(resolved_revisits, allowMissingColumns=True)
        .withColumn("is_intact", computed_digest == header_field("WARC-Payload-Digest"))
        .drop("refers_to")
    )


def header_field(name: str, header: Column | str = "header") -> Column:
    """Extract a WARC or HTTP header field by case-insensitive name; null if absent or empty."""
    return nullif(
        rtrim(regexp_extract(header, warc_files.field_pattern(name), 1)), lit("")
    )


def _build_page_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    is_revisit = coalesce(col("page_id") > col("original"), lit(False))
    http_header = concat(
        lit(
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
        ),
        length("payload"),
        lit("\r\n\r\n"),
    )
    stored_payload = when(is_revisit, lit(b"")).otherwise(col("payload"))
    uri = coalesce("url", lit("about:blank"))
    for char in "\r\n\t ":
        uri = replace(uri, lit(char), lit(f"%{ord(char):02X}"))
    if captured_at.tzinfo:
        captured_at = captured_at.astimezone(UTC)
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": concat(lit("sha1:"), _base32(col("sha1"))),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("original")),
        PAGE_ID_FIELD: col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header).cast("long") + length(stored_payload),
    }
    header_lines = (concat(lit(f"{name}: "), value) for name, value in fields.items())
    return pages.select(
        _record_id("page_id").alias("record_id"),
        concat_ws("\r\n", lit("WARC/1.1"), *header_lines).alias("header"),
        http_header.alias("http_header"),
        stored_payload.alias("payload"),
    )


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID, so a revisit can derive the original record's ID without a join."""
    md5_hex = md5(concat_ws(" ", page_id_col, "sha1"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(md5_hex, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _base32(sha1_hex: Column) -> Column:
    """Convert a 40-digit hex digest to RFC 4648 Base32, ten hex digits at a time."""
    groups = (
        lpad(conv(sha1_hex.substr(start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    )
    return translate(
        concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )
