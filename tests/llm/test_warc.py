"""Test WARC archives: lossless round trips, third-party files and deliberately corrupted files."""

import base64
import hashlib
import io
import struct
from collections import Counter

import pytest
import zstandard

from demandloom.literals import create_local_df
from demandloom.llm import queries, warc, warc_format
from tests.llm.corpus import TextGenerator, read_table_rows

SCHEMA = "page_id long, url string, html string, payload string"
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2020-01-01",
}
RECORD = warc_format.format_record(HEADERS, b"content")


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    generator = TextGenerator(15)
    archive_dir = tmp_path_factory.mktemp("crawl") / "archives"
    pages = [
        (n, f"http://a.example/{n}", f"<p>{generator.text(80)}</p>", None)
        for n in range(10, 200)
    ]
    pages += [
        (5, "http://b.example/é", pages[0][2], None),
        (None, None, pages[0][2], 5),
        (300, "http://c.example", None, None),
        (301, "http://c.example", "", 300),
        *[(302, "http://c.example", "twice\r\n\r\nWARC/1.1\r\n\r\n", None)] * 2,
        (303, "http://c.example", generator.text(300_000, "east"), None),
    ]
    pages[0] = (*pages[0][:3], 5)
    pages_df = create_local_df(spark, [(*page[:3], "clash") for page in pages], SCHEMA)
    warc.write_archives(pages_df.coalesce(2), str(archive_dir))
    return pages, archive_dir


@pytest.mark.parametrize("streamed_from", [1 << 27, 0], ids=["loaded", "streamed"])
def test_pages_round_trip_and_payloads_are_deduplicated(spark, archived, streamed_from):
    pages, archive_dir = archived
    records_df = warc.read_archives(
        spark, str(archive_dir), streamed_from_bytes=streamed_from
    )
    columns = "page_id url record_type refers_to payload payload_bytes payload_digest problem".split()
    actual = warc.resolve_revisits(records_df).select(*columns).toArrow().to_pylist()
    expected = Counter()
    for page_id, url, html, refers_to in pages:
        payload = (html or "").encode()
        record_fields = (
            ("revisit", refers_to, None) if refers_to else ("response", None, payload)
        )
        expected[page_id, url, *record_fields, len(payload), digest(html), None] += 1
    assert Counter(tuple(row.values()) for row in actual) == expected


def test_record_can_be_decoded_from_offset_with_embedded_dictionary(spark, archived):
    path = min(archived[1].glob("part*.warc.zst"))
    data = path.read_bytes()
    magic, size = struct.unpack_from("<II", data)
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(data[8 : 8 + size]))
    record = warc.read_archives(spark, str(path)).filter("page_id = 42").first()
    frame = data[record.offset : record.offset + record.frame_bytes]
    assert magic == 0x184D2A5D
    assert (
        zstandard.ZstdDecompressor(dictionary)
        .decompress(frame)
        .startswith(b"WARC/1.1\r\n")
    )
    with pytest.raises(zstandard.ZstdError):
        zstandard.decompress(frame)


@pytest.mark.parametrize(
    ("old", "new", "problem"),
    [
        (b"WARC/1.1", b"WARC/1.0", None),
        (b"WARC-Date: ", b"warc-date:\r\n\t", None),
        (b"WARC/1.1", b"HTTP/1.1", "bad_version"),
        (b"WARC-Date: ", b"WARC-Date ", "bad_header"),
        (b"WARC-Date", b"Other", "missing_header"),
        (b"Length: 7", b"Length: 8", "bad_length"),
        (b"content\r\n\r\n", b"content", "bad_length"),
        (b"\ncontent", b"\nCONTENT", "bad_digest"),
    ],
)
def test_headers_lengths_and_digests_are_validated(old, new, problem):
    assert warc_format.parse_record(RECORD.replace(old, new)).problem == problem


def test_reader_recovers_after_corrupt_frames():
    valid = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)
    bad_checksum = valid[:-1] + bytes([valid[-1] ^ 1])
    oversized = zstandard.compress(bytes(5000))
    data = (
        valid
        + b"garbage!!"
        + valid
        + bad_checksum
        + oversized
        + warc_format.EMPTY_FRAME
        + valid
        + valid[:-9]
    )
    frames = list(warc_format.FrameReader(io.BytesIO(data), max_record_bytes=1000))
    expected_errors = [
        None,
        "bad_frame",
        None,
        "bad_frame",
        "oversized_record",
        None,
        "truncated_frame",
    ]
    assert [frame.problem for frame in frames] == expected_errors
    assert sum(frame.length for frame in frames) == len(data)


def test_archives_roll_over_and_are_readable_from_hadoop_filesystem(spark, tmp_path):
    generator = TextGenerator(16)
    pages = [
        (n, "http://a.example", f"{n} {generator.text(100)}" * 20, None)
        for n in range(400)
    ]
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.crawl.link./archives", tmp_path.as_uri())
    archive_dir = "viewfs://crawl/archives/rolled"
    warc.write_archives(
        create_local_df(spark, pages, SCHEMA).coalesce(1), archive_dir, archive_bytes=1
    )
    magic_numbers = [
        path.read_bytes()[:4] for path in tmp_path.glob("rolled/part*.warc.zst")
    ]
    assert len(magic_numbers) > 1 and set(magic_numbers) == {
        struct.pack("<I", 0x184D2A5D)
    }
    records_df = warc.read_archives(spark, archive_dir, streamed_from_bytes=0)
    actual = records_df.select("page_id", "payload_digest", "problem").collect()
    assert sorted(actual) == [(n, digest(html), None) for n, _, html, _ in pages]


def test_empty_input_returns_no_records(spark, tmp_path):
    warc.write_archives(create_local_df(spark, [], SCHEMA), f"{tmp_path}/none")
    assert warc.read_archives(spark, f"{tmp_path}/none").count() == 0


def test_job_indexes_every_page(spark, small_dir):
    pages = read_table_rows(small_dir, "pages")
    expected = [
        (row["page_id"], len(row["html"].encode()), digest(row["html"]))
        for row in pages
    ]
    actual = queries.zstandard_archives(spark, small_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(expected)
