import io
import struct
from base64 import b32encode
from hashlib import sha1
from random import Random

import pytest
import zstandard
from pyspark.sql import functions as F

from starmart.llm.queries import archived_pages
from starmart.llm.warc import read_warc, write_warc
from starmart.llm.warc_frames import compress_archive, read_archive, read_part
from tests.llm.support import make_df, generate_text, read_table_records
from tests.support import bag, to_records

PAGES_SCHEMA = "page_id long, url string, html string, payload string"
DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)


def compute_digest(payload):
    return b32encode(sha1(payload).digest()).decode()


def make_warc_record(block=b"hello"):
    headers = (
        "WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nwarc-date: 2020-01-01T00:00:00Z\r\n"
        f"WARC-Target-URI:\r\n http://a.example/\r\nWARC-Payload-Digest: sha1:{compute_digest(block)}\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return headers.encode() + block + b"\r\n\r\n"


def read(data):
    return list(read_archive(io.BytesIO(data)))


@pytest.mark.parametrize("pack", [bytes, zstandard.compress])
def test_reads_dictionary_from_leading_frame(pack):
    blocks = [generate_text(Random(n), 50).encode() for n in range(100)]
    dictionary = zstandard.train_dictionary(
        4096, [make_warc_record(block) for block in blocks]
    )
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    frames = [compressor.compress(make_warc_record(block)) for block in blocks]
    stored_dictionary = pack(dictionary.as_bytes())
    dictionary_frame = (
        DICTIONARY_MAGIC + struct.pack("<I", len(stored_dictionary)) + stored_dictionary
    )
    records = read(
        dictionary_frame + (struct.pack("<II", 0x184D2A53, 2) + b"..").join(frames)
    )
    assert [(row["payload"], row["problem"]) for row in records] == [
        (block, None) for block in blocks
    ]
    assert (
        records[0]["offset"] == len(dictionary_frame)
        and records[0]["headers"]["warc-target-uri"] == "http://a.example/"
    )
    assert all(row["problem"] for row in read(b"".join(frames)))


# These records are intentionally malformed.
@pytest.mark.parametrize(
    "damaged, problem",
    [
        (make_warc_record().replace(b"WARC/1.0", b"HTTP/1.0"), "no WARC version line"),
        (make_warc_record().replace(b"warc-date", b"other"), "missing warc-date"),
        (
            make_warc_record().replace(b"WARC-Target-URI", b"Other"),
            "missing warc-target-uri",
        ),
        (
            make_warc_record().replace(b"WARC-Type:", b"stray\r\nWARC-Type:"),
            "header line without a name",
        ),
        (
            make_warc_record().replace(b"Length: 5", b"Length: 6"),
            "wrong content-length",
        ),
        (
            make_warc_record().replace(b"Length: 5", b"Length: five"),
            "wrong content-length",
        ),
        (make_warc_record() * 2, "wrong content-length"),
        (make_warc_record()[:-2], "no blank line at the end"),
        (make_warc_record().replace(b"hello", b"jello"), "wrong payload digest"),
        (b"", "no WARC version line"),
    ],
)
def test_reports_errors_for_malformed_records(damaged, problem):
    records = read(
        zstandard.compress(damaged) + zstandard.compress(make_warc_record(b""))
    )
    assert [row["problem"] for row in records] == [problem, None]


def test_reader_recovers_after_corrupt_frame():
    valid_frame = zstandard.ZstdCompressor(write_checksum=True).compress(
        make_warc_record()
    )
    # A bad checksum, garbage bytes and a truncated final frame, separated by valid frames.
    records = read(
        valid_frame[:-4]
        + b"0000"
        + valid_frame
        + b"rubbish" * 20_000
        + valid_frame
        + valid_frame[:30]
    )
    assert [bool(row["problem"]) for row in records] == [True, False, True, False, True]


def make_long_archive(kind):
    rng = Random(4)
    records = [
        make_warc_record(generate_text(rng, rng.randrange(900)).encode())
        for _ in range(800)
    ]
    if kind == "nested":
        # Random bytes are incompressible, so the inner archive's frames appear verbatim in the outer frame.
        inner = b"".join(
            zstandard.compress(make_warc_record(rng.randbytes(30_000)))
            for _ in range(12)
        )
        return b"".join(
            map(
                zstandard.compress,
                [
                    *records[:400],
                    make_warc_record(inner),
                    *records[400:],
                    make_warc_record(inner),
                ],
            )
        )
    if kind == "joined":
        return compress_archive(records[:400]) + compress_archive(records[400:])
    valid_archive = compress_archive(records)
    # Intentionally corrupt the archive: drop a byte range, insert garbage and truncate the end.
    corrupt_archive = (
        valid_archive[:200_100]
        + valid_archive[200_300:600_000]
        + b"rubbish" * 30_000
        + valid_archive[600_000:-9]
    )
    return corrupt_archive if kind == "damaged" else valid_archive


@pytest.mark.parametrize("kind", ["sound", "damaged", "nested", "joined"])
@pytest.mark.parametrize("part_bytes", [9_973, 100_000, 1 << 30])
def test_split_reads_match_full_archive_read(kind, part_bytes):
    data = make_long_archive(kind)
    splits = [
        list(read_part(io.BytesIO(data), start, part_bytes))
        for start in range(0, len(data), part_bytes)
    ]
    assert [row for split in splits for row in split] == read(data)
    assert sum(map(bool, splits)) >= min(3, len(splits))


def test_large_archive_is_split_across_tasks(spark, tmp_path):
    data = make_long_archive("sound")
    (tmp_path / "large.warc.zst").write_bytes(data)
    records = read_warc(
        spark, str(tmp_path), stream_above=0, part_bytes=len(data) // 8 + 1
    )
    records = records.select(
        "offset", "payload", F.spark_partition_id().alias("task")
    ).collect()
    assert sorted(row[:2] for row in records) == [
        (row["offset"], row["payload"]) for row in read(data)
    ]
    assert len({row.task for row in records}) == 8


def test_edge_case_pages_round_trip_with_deduplicated_payloads(
    shuffling_spark, tmp_path
):
    rows = [(n, f"http://a.example/{n}", "<p>hot</p>", "mine") for n in range(40)]
    rows += [
        (50, None, None, None),
        (51, "", "", None),
        (52, "a b\r\nWARC-Type: x", "é😀\r\n\r\nWARC/1.1\0", None),
    ]
    rows += [
        (53, "u", "twice", None),
        (53, "u", "twice", None),
        (None, "u", "twice", None),
        (None, "u", "alone", None),
    ]
    rows += [(54, "u", generate_text(Random(1), 400_000), None)]
    output_dir = tmp_path / "a folder"
    write_warc(
        make_df(shuffling_spark, rows, PAGES_SCHEMA),
        str(output_dir),
        archive_bytes=5000,
    )

    expected = []
    for page_id, _, html, _ in rows:
        payload = (html or "").encode()
        canonical_id = max(
            (
                row[0]
                for row in rows
                if (row[2] or "") == (html or "") and row[0] is not None
            ),
            default=None,
        )
        record_fields = (
            ("response", None, payload)
            if canonical_id == page_id
            else ("revisit", canonical_id, b"")
        )
        expected.append(
            (page_id, len(payload), compute_digest(payload), *record_fields, None)
        )
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
        "problem",
    )
    for stream_above in (0, 1 << 30):
        records = to_records(read_warc(shuffling_spark, str(output_dir), stream_above))
        assert sorted(
            (tuple(row[name] for name in columns) for row in records), key=repr
        ) == sorted(expected, key=repr)
    response_ids = {
        row["record_id"] for row in records if row["record_type"] == "response"
    }
    assert {
        dict(row["headers"])["warc-refers-to"] for row in records if row["refers_to"]
    } <= response_ids
    assert all(path.name.endswith(".warc.zst") for path in output_dir.iterdir())


def test_small_payloads_are_never_revisits(spark, tmp_path):
    pages_df = make_df(
        spark,
        [(n, "u", html, None) for n, html in enumerate(["ab", "ab", "abc", "abc"])],
        PAGES_SCHEMA,
    )
    write_warc(pages_df, str(tmp_path), min_revisit_bytes=3)
    records_df = read_warc(spark, str(tmp_path)).select("page_id", "refers_to")
    assert dict(records_df.collect()) == {0: None, 1: None, 2: 3, 3: None}


def test_empty_input_round_trip(spark, tmp_path):
    write_warc(make_df(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).count() == 0


def test_archived_pages_uses_dictionary_and_fails_on_corrupt_archive(
    spark, small_data, tmp_path
):
    payloads = {
        row["page_id"]: row["html"].encode()
        for row in read_table_records(small_data, "pages")
    }
    expected = {
        (page_id, len(payload), compute_digest(payload), "response", None): 1
        for page_id, payload in payloads.items()
    }
    assert bag(archived_pages(spark, small_data, str(tmp_path))) == expected
    assert all(
        path.read_bytes().startswith(DICTIONARY_MAGIC) for path in tmp_path.iterdir()
    )
    (tmp_path / "broken.warc.zst").write_bytes(b"rubbish")
    with pytest.raises(Exception, match="unreadable frame"):
        archived_pages(spark, small_data, str(tmp_path)).collect()
