"""Read and write web archives in the Zstandard WARC format (``*.warc.zst``)."""

import io
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from uuid import uuid4

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.llm.frames import text_or_empty
from starmart.llm.lookups import Lookup
from starmart.llm.warc_frames import (
    EMPTY_FRAME,
    compress_archive,
    read_archive,
    read_part,
)
from starmart.llm.workers import SLICE_BYTES, batch_by_size, map_batches
from starmart.sources.files import Folder
from starmart.sources.scratch import scratch_scope

SUFFIX = ".warc.zst"

_MAX_CONCURRENT_RENAMES = 32
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DECODED_SCHEMA = (
    "file string, offset long, headers map<string, string>, http_headers map<string, string>, payload binary, "
    "problem string"
)


def read_warc(
    spark: SparkSession,
    path: str,
    stream_above: int = 64 << 20,
    part_bytes: int = 64 << 20,
) -> DataFrame:
    """Read the archives at ``path`` (a file, directory or glob pattern) into one row per record.

    Returns ``file`` and the ``offset`` of the record's frame; ``record_type``, ``record_id``, ``url``, ``page_id`` and
    the page that a revisit ``refers_to``; the stored ``payload``; ``payload_bytes`` and ``payload_digest`` (without
    the algorithm prefix) of the full payload, even for revisits; and all ``headers`` and ``http_headers``.

    ``problem`` is null if the version, mandatory fields, content length and any SHA-1 payload digest are valid.
    A frame that cannot be decoded produces a row with only its location and ``problem``, and reading continues.
    Empty files produce no rows.

    Spark loads each archive in full, from any file system it supports. Archives over ``stream_above`` bytes are instead
    streamed record by record, with one task per ``part_bytes``, and must be on a file system that pyarrow supports.
    """
    schema = StructType.fromDDL(_DECODED_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        records = (record for row in rows for record in _read_records(*row, part_bytes))
        for chunk in batch_by_size(
            records, lambda record: 1000 + len(record.get("payload", b"")), SLICE_BYTES
        ):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(path)
    )
    uri = F.col("_metadata.file_path").alias("file")
    small_files = archives.where(F.col("length") <= stream_above).select(
        uri, "content", F.lit(0).alias("start")
    )
    start_offsets = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(part_bytes))
    ).alias("start")
    parts = archives.where(F.col("length") > stream_above).select(
        uri, F.lit(None).cast("binary"), start_offsets
    )
    # Rows describing parts are tiny, so without an explicit partition count Spark would put them all in one task.
    n_parts = parts.count()
    input_splits = (
        small_files.union(parts.repartitionByRange(n_parts, "file", "start"))
        if n_parts
        else small_files
    )

    headers = F.col("headers")
    is_revisit = F.col("headers")["warc-type"] == "revisit"
    content_length = F.col("http_headers")["content-length"].try_cast("long")
    return map_batches(input_splits, decode, schema).select(
        "file",
        "offset",
        headers["warc-type"].alias("record_type"),
        headers["warc-record-id"].alias("record_id"),
        headers["warc-target-uri"].alias("url"),
        headers["page-id"].try_cast("long").alias("page_id"),
        headers["refers-to-page-id"].try_cast("long").alias("refers_to"),
        "payload",
        F.when(is_revisit, content_length)
        .otherwise(F.octet_length("payload"))
        .alias("payload_bytes"),
        F.substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        "headers",
        "http_headers",
        "problem",
    )


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    crawled_at: datetime | None = None,
    archive_bytes: int = 32 << 20,
) -> None:
    """Append archives to ``output_dir``, with one record per row of ``pages`` (``page_id``, ``url``, ``html``).

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest id is a ``response``, and the others are ``revisit`` records that reference
    it and omit the payload. Duplicate rows produce identical records, pages without an id are never referenced, and
    missing URLs default to ``about:blank``. Page ids are stored in the Page-ID and Refers-To-Page-ID headers.

    Archives roll over at ``archive_bytes`` of uncompressed records, and are published only after all are written.
    """

    def compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record.as_py() for batch in batches for record in batch["record"])
        for chunk in batch_by_size(records, len, archive_bytes):
            yield pa.record_batch(
                {
                    "archive": pa.array([compress_archive(chunk)], pa.binary()).view(
                        pa.string()
                    )
                }
            )

    spark = pages.sparkSession
    folder = Folder(pages.sparkSession, output_dir)
    run_id = uuid4().hex[:12]
    with scratch_scope(spark), folder.new_workspace() as staging:
        record = _record((crawled_at or datetime.now(UTC)).astimezone(UTC))
        archives = map_batches(
            _with_revisits(pages, min_revisit_bytes).select(record),
            compress,
            "archive string",
        )
        # Spark's text writer writes bytes unchanged to any file system and discards output from failed task attempts.
        # It always appends a line separator, so use an empty skippable frame as the separator.
        writer = archives.write.option("maxRecordsPerFile", 1)
        writer.text(
            f"{staging.path}/parts", compression="none", lineSep=EMPTY_FRAME.decode()
        )
        staged_paths = [
            f"{staging.name}/parts/{name}"
            for name in folder.names(f"{staging.name}/parts")
        ]
        final_names = [
            f"pages-{run_id}-{index:06d}{SUFFIX}" for index in range(len(staged_paths))
        ]
        with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
            list(pool.map(folder.publish, staged_paths, final_names))


def _read_records(
    file_uri: pa.Scalar, content: pa.Scalar, start: pa.Scalar, part_bytes: int
) -> Iterator[dict]:
    """Yield an archive's records from ``content``, or stream the part at offset ``start`` if ``content`` is null."""
    uri = file_uri.as_py()
    if content.is_valid:
        raw = pa.BufferReader(content.as_buffer())
    else:
        file_system, path = pyarrow.fs.FileSystem.from_uri(
            uri.replace("s3a://", "s3://", 1)
        )
        raw = file_system.open_input_file(path)
    with io.BufferedReader(raw, 1 << 20) as file:
        for record in (
            read_archive(file)
            if content.is_valid
            else read_part(file, start.as_py(), part_bytes)
        ):
            yield {"file": uri, **record}


def _with_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``payload`` and, for duplicates, the ``refers_to`` page id. Groups by digest rather than the full payload."""
    payloads = pages.select(
        F.col("page_id").cast("long"),
        "url",
        text_or_empty("html").cast("binary").alias("payload"),
    )
    # SHA-1 has known collisions, so deduplicate on SHA-256.
    keyed = payloads.withColumn("payload_key", F.unhex(F.sha2("payload", 256)))
    duplicates = (
        keyed.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("payload_key")
        .agg(F.max("page_id").alias("holder"), F.count("*").alias("n_rows"))
        .where("n_rows > 1")
    )
    joined = Lookup.store(duplicates, "payload_key").join(
        keyed, "payload_key", "left", holder="holder"
    )
    return joined.withColumn("refers_to", F.nullif(F.col("holder"), F.col("page_id")))


def _record(crawled_at: datetime) -> Column:
    is_revisit = F.col("refers_to").isNotNull()
    http_header = _format_header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.octet_length("payload"),
        },
    )
    content_block = F.concat(
        http_header, F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    )
    url = F.coalesce(F.nullif(text_or_empty("url"), F.lit("")), F.lit("about:blank"))
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    warc_header = _format_header_block(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _record_id("page_id"),
            "WARC-Date": F.lit(f"{crawled_at:%Y-%m-%dT%H:%M:%SZ}"),
            "WARC-Target-URI": url,
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _base32(F.sha1("payload"))),
            "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": F.when(is_revisit, _record_id("refers_to")),
            "Page-ID": F.col("page_id"),
            "Refers-To-Page-ID": F.col("refers_to"),
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": F.octet_length(content_block),
        },
    )
    return F.concat(warc_header, content_block, F.lit(b"\r\n\r\n")).alias("record")


def _format_header_block(start_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block: the start line, one line per non-null field, and a blank line."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(start_line), *lines, F.lit("\r\n")).cast("binary")


def _record_id(page_id_col: str) -> Column:
    """Derive a UUID from the page id and payload digest, so a revisit can reference its response without a join."""
    hex_digest = F.md5(F.concat_ws(" ", page_id_col, F.hex("payload_key")))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _base32(sha1_hex: Column) -> Column:
    """Encode a 160-bit hex digest as RFC 4648 Base32, 40 bits at a time."""
    groups = (
        F.lpad(F.conv(F.substring(sha1_hex, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return F.translate(
        F.concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )
