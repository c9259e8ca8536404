"""Write web pages as WARC archives, and read archives into a DataFrame.

Tasks stream the files through Arrow's file systems (local and mounted folders, HDFS, S3, GCS), so an archive
may be larger than memory.
"""

import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starweave.llm.joins import ROW_KEY, skew_aware_join, row_key
from starweave.llm.warc_format import (
    PARTIAL_PAYLOAD_FIELDS,
    WarcError,
    declared_length,
    decode_record,
    encode_record,
    iter_gzip_members,
    seek_record,
)
from starweave.operators.skew import (
    LANE_ROWS,
    explode_slices,
    assign_slice,
    repartition_full_width,
    task_count,
)
from starweave.sources.folders import CommittableFolder
from starweave.workspace import materialize

RECORD_SCHEMA = (
    "path string, offset long, length long, record_type string, record_id string, target_uri string, "
    "headers map<string, string>, http_headers map<string, string>, payload binary, payload_bytes long, "
    "payload_digest string, error string"
)
PAGE_ID_FIELD = "WARC-Page-ID"
ORIGINAL_ID_FIELD = "WARC-Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_FIELD = re.compile(r"[\x00-\x20\x7f]")
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    compression_level: int = 6,
) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files to an empty ``folder``; return (path, n_records) per file.

    Each row becomes one record with the UTF-8 html as its payload. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the row with the smallest page id becomes a response record, and its duplicates become revisit
    records that hold only the HTTP headers. Rows tied for the smallest id are all responses, and null ids sort
    last. Null html is written as an empty payload. A null url is omitted; spaces and control characters in a url
    are percent-encoded. Payloads are never truncated, and empty input produces no files.

    Each task writes to a hidden temporary file and renames it on completion, so a failed task leaves no partial
    archive and its retry overwrites the file.
    """
    target = CommittableFolder(pages.sparkSession, folder)
    if target.children():
        raise FileExistsError(f"{folder} is not empty")
    folder = target.uri
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.select(
        *row_key("page_id", "html"),
        "page_id",
        "url",
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    )
    records = payloads.join(
        _find_revisits(payloads, min_revisit_bytes), ROW_KEY, "left"
    ).drop(*ROW_KEY)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for i in range(0, len(batch), 64)
            for row in batch[i : i + 64].to_pylist()
        )
        members = (
            _encode_page_record(date=date, level=compression_level, **row)
            for row in rows
        )
        if first := next(members, None):
            name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
            count = _write_archive(folder, name, chain([first], members))
            yield pa.record_batch({"path": [f"{folder}/{name}"], "n_records": [count]})

    return materialize(
        records.mapInArrow(write_partition, "path string, n_records long")
    )


def list_archives(spark: SparkSession, location: str) -> DataFrame:
    """Return the ``path`` of every ``.warc.gz`` file in a folder or glob pattern, without reading its content."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(location)
        .select("path")
    )


def read_warc(archives: DataFrame, strict: bool = True) -> DataFrame:
    """Read the files in the ``path`` column of ``archives`` into one ``RECORD_SCHEMA`` row per record.

    Each file is read sequentially by a single task. ``offset`` and ``length`` locate a record's gzip member.
    ``payload_bytes`` and ``payload_digest`` describe the full payload: for a revisit, whose ``payload`` is
    empty until ``resolve_revisits``, they come from its headers. Field names in both maps are lowercase.

    A record with invalid compression, framing or digests fails the job. If not ``strict``, it yields a row with only
    its location and an ``error``, and reading resumes at the next record. The rows of a file cover all its bytes.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for row in _read_archive(path):
                if strict and "error" in row:
                    raise WarcError(f"{path}, offset {row['offset']}: {row['error']}")
                rows.append(row)
                buffered_bytes += row.get("length", 0) + len(row.get("payload", b""))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return (
        archives.select("path")
        .dropna()
        .repartitionByRange(task_count(archives), "path")
        .mapInArrow(read_partition, RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in the ``payload`` of each revisit in ``read_warc`` output from a complete record with the same digest.

    The payload is null if there is no matching record. All other rows and columns are unchanged. The join key is
    salted so that a hot digest, such as an error page with millions of revisits, does not overload a single task.
    """
    materialized = materialize(records)
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    is_partial = F.arrays_overlap(
        F.map_keys("headers"), F.lit(list(PARTIAL_PAYLOAD_FIELDS))
    )
    complete = materialized.where(
        ~is_revisit & ~is_partial & F.col("payload_digest").isNotNull()
    )
    payloads = complete.groupBy(F.col("payload_digest").alias("digest")).agg(
        F.first("payload").alias("payload")
    )

    digest = F.coalesce("payload_digest", F.lit("")).alias("digest")
    revisits = materialized.where(is_revisit).select(digest, F.struct("*").alias("row"))
    digest_counts = materialize(
        revisits.groupBy("digest").agg(F.count("*").alias("copies"))
    )
    salt = assign_slice(F.struct("row.path", "row.offset"), "copies", LANE_ROWS)
    salted = skew_aware_join(revisits, digest_counts, "digest", "copies").withColumn(
        "slice", salt
    )
    originals = digest_counts.join(payloads, "digest", "left").withColumn(
        "slice", explode_slices("copies", LANE_ROWS)
    )
    joined = repartition_full_width(salted, "digest", "slice").join(
        originals.drop("copies").hint("merge"), ["digest", "slice"]
    )
    resolved = joined.select(
        F.col("row").withField("payload", F.col("payload")).alias("row")
    ).select("row.*")
    return materialized.where(~is_revisit).union(resolved)


def _find_revisits(payloads: DataFrame, min_bytes: int) -> DataFrame:
    """Return the row key and ``original_id`` of each revisit. Shuffles digests rather than payloads."""
    eligible = payloads.where(F.length("payload") >= min_bytes)
    digests = materialize(
        eligible.select(
            *ROW_KEY, "page_id", F.unhex(F.sha2("payload", 256)).alias("digest")
        )
    )
    groups = digests.groupBy("digest").agg(
        F.min("page_id").alias("original_id"), F.count("*").alias("copies")
    )
    duplicates = skew_aware_join(
        digests, materialize(groups.where("copies > 1")), "digest", "copies"
    )
    revisits = duplicates.where(~F.col("page_id").eqNullSafe(F.col("original_id")))
    return materialize(revisits.select(*ROW_KEY, "original_id").distinct())


def _encode_page_record(
    page_id, url: str | None, payload: bytes, original_id, date: str, level: int
) -> bytes:
    digest = hashlib.sha256(payload).hexdigest()

    def make_record_id(source_id) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{source_id}:{digest}').urn}>"

    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url
        and _UNSAFE_IN_FIELD.sub(lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        PAGE_ID_FIELD: page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    http_head = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if original_id is None:
        return encode_record(headers, http_head + payload, level)
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original_id),
        ORIGINAL_ID_FIELD: original_id,
    }
    return encode_record(headers, http_head, level)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop-style location, which is unescaped and uses ``s3a`` for S3."""
    if location.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", location), safe=":/@"))


def _write_archive(folder: str, name: str, members: Iterator[bytes]) -> int:
    filesystem, directory = _resolve_filesystem(folder)
    filesystem.create_dir(directory)
    temp_path = f"{directory}/.{name}.{uuid.uuid4().hex}"
    count = 0
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    )
    try:
        with stream:
            for count, member in enumerate(members, 1):
                stream.write(member)
    except Exception:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, f"{directory}/{name}")
    return count


def _read_archive(path: str) -> Iterator[dict]:
    filesystem, file_path = _resolve_filesystem(path)
    offset = 0
    with io.BufferedReader(
        filesystem.open_input_file(file_path), _BUFFER_BYTES
    ) as stream:
        while stream.peek(1):
            try:
                for length, member in iter_gzip_members(stream):
                    yield {
                        "path": path,
                        "offset": offset,
                        "length": length,
                        **_member_to_row(member),
                    }
                    offset += length
            except WarcError as error:
                # Reading the corrupt member may have consumed valid ones, so rescan from just after its first byte.
                next_offset = seek_record(stream, offset + 1)
                yield {
                    "path": path,
                    "offset": offset,
                    "length": next_offset - offset,
                    "error": str(error),
                }
                offset = next_offset


def _member_to_row(member: bytes) -> dict:
    try:
        headers, http_headers, payload = decode_record(member)
    except WarcError as error:
        return {"error": str(error)}
    return {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "target_uri": headers.get("warc-target-uri"),
        "headers": headers,
        "http_headers": http_headers,
        "payload": payload,
        "payload_bytes": (
            declared_length(http_headers)
            if headers.get("warc-type") == "revisit"
            else len(payload)
        ),
        "payload_digest": headers.get("warc-payload-digest"),
    }
