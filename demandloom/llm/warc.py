"""Read and write web pages as ``.warc.zst`` archives."""

import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    md5,
    sha2,
    struct,
    substring_index,
    to_json,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from demandloom.llm import warc_format
from demandloom.llm.batches import SLICE_BYTES, split_batches
from demandloom.llm.columns import id_sort_key, unpack_rows, utf8_bytes
from demandloom.llm.scratch import ScratchSpace
from demandloom.operators.joins import lookup_join, salted_join
from demandloom.sources.files import get_qualified_path

ARCHIVE_SUFFIX = ".warc.zst"
# Spark's size limit for a single value, and therefore the largest page that can be written.
MAX_VALUE_BYTES = 2**31 - 1
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)
_DICTIONARY_BYTES = 64 << 10
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "frame_bytes": pa.int64(),
        "problem": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    archive_bytes: int = 64 << 20,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new ``output_dir``.

    Each task rolls over to a new archive after about ``archive_bytes`` of HTML, which keeps the
    files small enough for Spark to load.

    Payloads are deduplicated: the page with the smallest id is written as a response record and
    the others as revisit records that refer to it. Null ids sort last, ties are broken by URL, and
    rows that match in all three columns produce identical records. Null HTML is written as an empty
    payload, and long HTML is never truncated. The header for a null id or URL is omitted. Other
    columns are ignored, and empty input produces a directory with no records.
    """
    scratch = ScratchSpace(pages.sparkSession)
    df = pages.select(
        col("page_id").cast("long"), "url", utf8_bytes("html").alias("payload")
    )
    df = df.withColumn("content", unhex(sha2("payload", 256)))
    record_hash = md5(to_json(struct("page_id", "url", "content")))
    record_key = struct(
        id_sort_key("page_id").alias("precedence"), "url", record_hash.alias("identity")
    )
    df = df.withColumn("own", record_key)
    counts_df = df.groupBy("content").agg(
        F.min("own").alias("first"), count("*").alias("copies")
    )
    duplicates_df = scratch.store(counts_df.where(col("copies") > 1).drop("copies"))
    df = lookup_join(df, duplicates_df, ["content"], "own", "left").drop("content")

    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    parts_per_archive = max(1, archive_bytes // SLICE_BYTES)
    frames_df = df.mapInArrow(
        partial(_build_archive_parts, date, parts_per_archive), "frames binary"
    )
    # Spark's text writer can commit raw bytes to any file system. Use an empty skippable frame as
    # the line separator, since every Zstandard reader ignores it.
    separator = warc_format.EMPTY_FRAME.decode()
    writer = frames_df.select(col("frames").cast("string")).write.option(
        "maxRecordsPerFile", parts_per_archive
    )
    writer.text(output_dir, "none", separator)
    _rename_archive_files(pages.sparkSession, output_dir)
    scratch.release(duplicates_df)


def read_archives(
    spark: SparkSession,
    input_dir: str,
    max_record_bytes: int = 1 << 29,
    streamed_from_bytes: int = 128 << 20,
) -> DataFrame:
    """Read the ``.warc.zst`` files in ``input_dir`` into a DataFrame with one row per record.

    Returns ``archive``, ``offset``, ``frame_bytes``, ``headers``, ``payload`` (null for revisit
    records) and the common headers as columns. A corrupt or invalid record is returned as a row
    with its error code in ``problem``; it never fails the job or causes later records to be lost.
    To guard against decompression bombs, records over ``max_record_bytes`` are treated as invalid.

    Spark loads each archive fully into memory, which works on any file system for files up to
    2 GiB. To save memory, archives of at least ``streamed_from_bytes`` are streamed instead if
    PyArrow supports their file system.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{ARCHIVE_SUFFIX}")
        .load(input_dir)
    )
    load_in_memory = (col("length") < streamed_from_bytes) | lit(
        not _can_stream(spark, input_dir)
    )
    archives_df = (
        files_df.where(load_in_memory)
        .select("path", "content")
        .unionByName(
            files_df.where(~load_in_memory).select("path"), allowMissingColumns=True
        )
    )
    records = archives_df.mapInArrow(
        partial(_parse_archive_batches, max_record_bytes),
        from_arrow_schema(_RECORD_SCHEMA),
    )
    headers = col("headers")
    return records.withColumns(
        {
            "record_type": headers["warc-type"],
            "record_id": headers["warc-record-id"],
            "url": headers["warc-target-uri"],
            "page_id": headers["warc-page-id"].try_cast("long"),
            "payload_bytes": length("payload").cast("long"),
            "payload_digest": substring_index(headers["warc-payload-digest"], ":", -1),
            "refers_to_record": headers["warc-refers-to"],
        }
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its response to fill ``payload_bytes`` and ``refers_to`` (its page id).

    Both stay null if the response is missing or corrupt. ``records`` is scanned more than once.
    """
    grouped_responses = records.where(col("payload_bytes").isNotNull()).groupBy(
        col("record_id").alias("target")
    )
    targets_df = grouped_responses.agg(
        F.min("page_id").alias("page"), F.min("payload_bytes").alias("size")
    )
    df = records.select(
        struct("*").alias("row"), col("refers_to_record").alias("target")
    )
    df = salted_join(
        df, targets_df, ["target"], struct("row.archive", "row.offset"), "left"
    )
    payload_bytes = coalesce("row.payload_bytes", "size")
    return unpack_rows(df, {"payload_bytes": payload_bytes, "refers_to": col("page")})


def _build_archive_parts(
    date: str, parts_each: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compress a partition's pages into archive parts, ``parts_each`` per archive.

    Each archive starts with a compression dictionary trained on the partition's first records.
    """
    page_batches = (batch.to_pylist() for batch in split_batches(batches, "payload"))
    parts = (
        [_format_page_record(page, date) for page in pages] for pages in page_batches
    )
    if not (first_part := next(parts, None)):
        return
    try:
        dictionary_size = min(_DICTIONARY_BYTES, sum(map(len, first_part)) // 10)
        dictionary = zstandard.train_dictionary(
            dictionary_size, first_part, k=512, d=8, f=16
        )
        dictionary_frame = warc_format.build_dictionary_frame(dictionary)
    except zstandard.ZstdError:
        # Training fails with too few records. The dictionary is optional, so continue without one.
        dictionary, dictionary_frame = None, b""
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    for part_index, records in enumerate(chain([first_part], parts)):
        frames = [
            b"" if part_index % parts_each else dictionary_frame,
            *map(compressor.compress, records),
        ]
        yield pa.record_batch({"frames": [b"".join(frames)]})


def _format_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    canonical_key = page["first"]
    is_revisit = canonical_key is not None and canonical_key != page["own"]
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["own"]),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{warc_format.sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(canonical_key)
        headers["WARC-Refers-To-Target-URI"] = canonical_key["url"]
    http_header = (
        _HTTP_HEADER_TEMPLATE.format(len(payload)).encode() + warc_format.BLANK_LINE
    )
    return warc_format.format_record(
        headers, http_header if is_revisit else http_header + payload
    )


def _record_id(record_key: dict) -> str:
    return f"<{uuid.UUID(record_key['identity'], version=3).urn}>"


def _rename_archive_files(spark: SparkSession, output_dir: str) -> None:
    """Rename the ``.txt`` files committed by the text writer to use the archive suffix."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    file_system = hadoop_path(output_dir).getFileSystem(
        spark._jsc.hadoopConfiguration()
    )
    for status in file_system.listStatus(hadoop_path(output_dir)):
        name = status.getPath().getName()
        if name.endswith(".txt"):
            target = hadoop_path(output_dir, name.removesuffix(".txt") + ARCHIVE_SUFFIX)
            if not file_system.rename(status.getPath(), target):
                raise OSError(f"Could not give {output_dir}/{name} its final name.")


def _can_stream(spark: SparkSession, input_dir: str) -> bool:
    try:
        pyarrow.fs.FileSystem.from_uri(get_qualified_path(spark, input_dir))
    except (pa.ArrowException, OSError):
        return False
    return True


def _parse_archive_batches(
    max_record_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path, stream in _open_archives(batches):
        for frame in warc_format.FrameReader(stream, max_record_bytes):
            row = {"archive": path, "offset": frame.offset, "frame_bytes": frame.length}
            if frame.problem:
                rows.append({**row, "problem": frame.problem})
            else:
                rows.append(
                    {**row, **warc_format.parse_record(frame.content)._asdict()}
                )
            buffered_bytes += len(frame.content or path)
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _open_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, BinaryIO]]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            if content.is_valid:
                yield path, pa.BufferReader(content.as_buffer())
                continue
            file_system, location = pyarrow.fs.FileSystem.from_uri(path)
            with file_system.open_input_stream(location, compression=None) as stream:
                yield path, stream
