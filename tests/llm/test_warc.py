import base64
import gzip
import hashlib
import io
import random
from datetime import UTC, datetime
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from starweave.llm import warc, warc_format
from starweave.llm.warc import list_archives, read_warc, resolve_revisits, write_warc
from starweave.llm.warc_format import (
    WarcError,
    decode_record,
    encode_record,
    iter_gzip_members,
)
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, create_dataframe

PAGES_SCHEMA = "page_id long, url string, html string"


def test_write_read_round_trip(spark, tmp_path):
    shared_html = "é" * 50
    small_html = "x" * 99
    duplicate_html = generate_text(2)
    # Synthetic adversarial inputs: a page that mimics record framing and a URL that attempts header injection.
    framing_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00\x1f😀"
    injection_url = "http://a.example/ x\r\nWARC-Type: x"
    large_html = generate_text(1, 300_000)
    pages = [
        (5, shared_html),
        (3, shared_html),
        (None, shared_html),
        (6, small_html),
        (7, small_html),
        (8, None),
        (9, ""),
        (10, framing_html),
        (11, large_html),
    ]
    pages += [
        (12, duplicate_html),
        (12, duplicate_html),
        (13, duplicate_html),
        (13, duplicate_html),
    ]
    rows = [
        (page_id, {8: None, 10: injection_url}.get(page_id, "http://a.example/"), html)
        for page_id, html in pages
    ]
    output_dir = str(tmp_path / "with blank")
    captured_at = datetime(2020, 1, 2, tzinfo=UTC)
    archives = write_warc(
        with_conflicting_columns(create_dataframe(spark, rows, PAGES_SCHEMA)),
        output_dir,
        captured_at=captured_at,
    )
    assert sum(archive.n_records for archive in archives.collect()) == len(rows)

    records = read_warc(list_archives(spark, output_dir)).collect()
    revisits = {5: "3", None: "3", 13: "12"}
    assert_same_rows(
        [
            (
                r.headers.get("warc-page-id"),
                r.headers.get("warc-refers-to-page-id"),
                r.payload,
                r.payload_bytes,
            )
            for r in records
        ],
        [
            (
                page_id and str(page_id),
                revisits.get(page_id),
                b"" if page_id in revisits else payload,
                len(payload),
            )
            for page_id, payload in (
                (page_id, (html or "").encode()) for page_id, html in pages
            )
        ],
    )
    responses = {
        record.record_id: record
        for record in records
        if record.record_type == "response"
    }
    for record in records:
        original = responses[record.headers.get("warc-refers-to", record.record_id)]
        assert (
            record.payload_digest
            == f"sha256:{hashlib.sha256(original.payload).hexdigest()}"
        )
        assert record.headers["warc-date"] == "2020-01-02T00:00:00Z"
    assert {r.target_uri for r in records} == {
        None,
        "http://a.example/",
        "http://a.example/%20x%0D%0AWARC-Type:%20x",
    }


def test_each_record_is_a_gzip_member_at_its_offset(spark, tmp_path):
    pages = create_dataframe(
        spark,
        [
            (page_id, "http://a.example/", generate_text(page_id))
            for page_id in range(6)
        ],
        PAGES_SCHEMA,
    )
    records = read_warc(write_warc(pages, str(tmp_path))).collect()
    assert len(records) == 6 and not list(tmp_path.glob(".*"))
    for record in records:
        with open(record.path.removeprefix("file:"), "rb") as archive:
            archive.seek(record.offset)
            member = gzip.decompress(archive.read(record.length))
        assert member.startswith(b"WARC/1.1\r\n") and member.endswith(
            record.payload + b"\r\n\r\n"
        )
    with pytest.raises(FileExistsError):
        write_warc(pages, str(tmp_path))


def test_resolve_revisits_restores_all_payloads(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "LANE_ROWS", 7)
    html_by_id = {
        page_id: generate_text(min(page_id % 5, 2)) for page_id in range(60)
    } | {60: "", 61: "small", 62: "small"}
    pages = create_dataframe(
        spark,
        [(page_id, None, text) for page_id, text in html_by_id.items()],
        PAGES_SCHEMA,
    )
    records = read_warc(write_warc(pages, str(tmp_path))).selectExpr(
        "*", "1 AS row", "2 AS digest", "3 AS slice"
    )
    resolved = resolve_revisits(records)
    assert resolved.columns == records.columns
    actual = [
        (int(record.headers["warc-page-id"]), record.payload.decode())
        for record in resolved.collect()
    ]
    assert_same_rows(actual, html_by_id.items())


def test_revisit_without_complete_original_has_null_payload(spark, tmp_path):
    digest_header = {
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(b'some content').hexdigest()}"
    }
    members = [
        encode_record(
            {"WARC-Type": "resource", "WARC-Truncated": "length", **digest_header},
            b"some",
            6,
        ),
        encode_record({"WARC-Type": "revisit", **digest_header}, b"", 6),
        encode_record({"WARC-Type": "resource"}, b"no digest", 6),
        encode_record({"WARC-Type": "revisit"}, b"", 6),
        # Intentionally malformed record.
        gzip.compress(b"no record"),
    ]
    (tmp_path / "partial.warc.gz").write_bytes(b"".join(members))
    resolved = resolve_revisits(
        read_warc(list_archives(spark, str(tmp_path)), strict=False)
    ).orderBy("offset")
    assert [record.payload for record in resolved.collect()] == [
        b"some",
        None,
        b"no digest",
        None,
        None,
    ]


def test_empty_input_produces_no_records(spark, tmp_path):
    records = read_warc(
        write_warc(create_dataframe(spark, [], PAGES_SCHEMA), str(tmp_path))
    )
    assert records.collect() == resolve_revisits(records).collect() == []


@pytest.mark.parametrize("read_bytes", [1, 7, 23, 1 << 14])
def test_gzip_member_boundaries_are_independent_of_read_size(monkeypatch, read_bytes):
    monkeypatch.setattr(warc_format, "READ_BYTES", read_bytes)
    contents = [b"one", b"", generate_text(1, 500).encode()]
    members = [gzip.compress(content) for content in contents]
    assert list(iter_gzip_members(io.BytesIO(b"".join(members)))) == list(
        zip(map(len, members), contents)
    )


def test_member_buffering_is_bounded_by_record_framing(monkeypatch):
    monkeypatch.setattr(warc_format, "READ_BYTES", 64)
    monkeypatch.setattr(warc_format, "UNFRAMED_BYTES", 1000)
    block = generate_text(1, 20_000).encode()
    # Intentionally malformed: one member containing many records, and one that is not a WARC record.
    multi_record_member = gzip.compress(
        b"".join(
            gzip.decompress(encode_record({}, generate_text(seed).encode(), 1))
            for seed in range(300)
        )
    )
    members = [multi_record_member, gzip.compress(block), encode_record({}, block, 6)]
    lengths, (*malformed_contents, valid_content) = zip(
        *iter_gzip_members(io.BytesIO(b"".join(members)))
    )
    assert (
        lengths == tuple(map(len, members))
        and decode_record(valid_content).payload == block
    )
    for content in malformed_contents:
        assert len(content) < 3000
        with pytest.raises(WarcError):
            decode_record(content)


def test_validates_records_from_other_writers():
    digest = base64.b32encode(hashlib.sha1(b"body").digest())
    header = (
        b"WARC/1.0\r\nWARC-Type: resource\r\nX-Note: folded\r\n  line\r\nWARC-Payload-Digest: sha1:"
        + digest
    )
    record = decode_record(header + b"\r\ncontent-length: 4\r\n\r\nbody\r\n\r\n")
    assert (record.payload, record.headers["x-note"]) == (b"body", "folded line")
    # Intentionally corrupt the payload or the content length.
    for suffix, expected_error in [
        (b"4\r\n\r\nbodY", "digest"),
        (b"3\r\n\r\nbody", "frame"),
        (b"5\r\n\r\nbody", "frame"),
    ]:
        with pytest.raises(WarcError, match=expected_error):
            decode_record(header + b"\r\nContent-Length: " + suffix + b"\r\n\r\n")


def test_corruption_raises_in_strict_mode_and_is_reported_otherwise(spark, tmp_path):
    valid_member = encode_record({"WARC-Type": "resource"}, b"some content", 6)
    # Intentionally corrupt one block and truncate the archive.
    corrupt_member = gzip.compress(
        gzip.decompress(valid_member).replace(b"some", b"same")
    )
    (tmp_path / "damaged.warc.gz").write_bytes(
        valid_member + corrupt_member + valid_member + valid_member[:-5]
    )
    archives = list_archives(spark, str(tmp_path))
    errors = [record.error for record in read_warc(archives, strict=False).collect()]
    assert errors == [
        None,
        "warc-block-digest does not match",
        None,
        "the archive ends inside a record",
    ]
    with pytest.raises(
        PythonException, match=f"offset {len(valid_member)}: warc-block-digest"
    ):
        read_warc(archives).collect()


# Functions that intentionally corrupt a gzip member.
CORRUPTIONS = {
    "none": lambda member, rng: member,
    "cut short": lambda member, rng: member[: rng.randrange(1, len(member) - 8)],
    "headless": lambda member, rng: member[rng.randrange(1, len(member)) :],
    "overwritten": lambda member, rng: member[:40] + rng.randbytes(20) + member[60:],
    "noise": lambda member, rng: b"\x1f\x8b\x08".join(
        rng.randbytes(rng.randrange(6000)) for _ in range(3)
    ),
}


@settings(deadline=None, max_examples=200)
@given(st.lists(st.sampled_from(list(CORRUPTIONS)), max_size=8), st.integers(0, 1000))
def test_recovers_all_valid_records_around_corrupt_members(
    tmp_path_factory, corruptions, seed
):
    rng = random.Random(seed)
    archive = tmp_path_factory.getbasetemp() / "broken.warc.gz"
    payloads = [
        generate_text(i, rng.choice([5, 3000])).encode()
        for i in range(len(corruptions))
    ]
    members = [
        CORRUPTIONS[corruption](encode_record({}, payload, 6), rng)
        for corruption, payload in zip(corruptions, payloads)
    ]
    archive.write_bytes(b"".join(members))
    rows = list(warc._read_archive(str(archive)))
    valid_payloads = [
        payload
        for corruption, payload in zip(corruptions, payloads)
        if corruption == "none"
    ]
    assert [row["payload"] for row in rows if "error" not in row] == valid_payloads
    boundaries = list(accumulate((row["length"] for row in rows), initial=0))
    assert boundaries == [*(row["offset"] for row in rows), archive.stat().st_size]


def test_failed_write_leaves_no_partial_file(tmp_path):
    def iter_members_then_fail():
        yield encode_record({}, b"some content", 6)
        raise OSError("a failure made up for the test")

    with pytest.raises(OSError, match="made up"):
        warc._write_archive(str(tmp_path), "part.warc.gz", iter_members_then_fail())
    assert not list(tmp_path.iterdir())
