import base64
import gzip
import hashlib
from collections import Counter

from pinpost.llm.warc import PLACEHOLDER_URL, read_warc, write_warc
from tests.llm.support import generate_text, with_clashing_columns
from tests.support import make_df

PAGE = "<p>" + "é" * 60
NESTED_RECORD = "WARC/1.1\r\nContent-Length: 1\r\n\r\nx\r\n\r\n"


def pages(spark, rows):
    return with_clashing_columns(
        make_df(spark, "page_id long, url string, html string", rows)
    )


def make_warc_record(
    block: bytes, *extra_headers: str, length: int | None = None
) -> bytes:
    headers = [
        "WARC/1.0",
        "WARC-Type: resource",
        *extra_headers,
        f"Content-Length: {length or len(block)}",
    ]
    return gzip.compress(
        "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    )


def test_pages_round_trip_and_large_duplicates_become_revisit_records(spark, tmp_path):
    cases = [
        (3, PAGE, None),
        (3, PAGE, None),
        (4, PAGE, 3),
        (None, PAGE, 3),
        (5, "x" * 99, None),
        (6, "x" * 99, None),
        (7, "x" * 100, None),
        (8, "x" * 100, 7),
        (9, None, None),
        (10, "", None),
        (11, NESTED_RECORD, None),
        (12, generate_text(0, 400_000), None),
    ]
    rows = [
        (page_id, f"http://a.example/{page_id}\r\nX: y", html)
        for page_id, html, _ in cases
        if page_id != 9
    ]
    rows.append((9, None, None))
    write_warc(pages(spark, rows).repartition(20), str(tmp_path / "a b"))
    actual = read_warc(spark, str(tmp_path / "a b")).collect()

    def make_expected_record(page_id, html, original_id):
        payload = (html or "").encode()
        url = (
            PLACEHOLDER_URL
            if page_id == 9
            else f"http://a.example/{page_id}%0D%0AX:%20y"
        )
        record_type, stored_payload = (
            ("response", payload) if original_id is None else ("revisit", None)
        )
        digest = hashlib.sha256(payload).hexdigest()
        return (
            record_type,
            page_id,
            url,
            original_id,
            len(payload),
            digest,
            stored_payload,
        )

    records = Counter((row.record_type, *row[4:10]) for row in actual)
    assert records == Counter(make_expected_record(*case) for case in cases)
    for file in (tmp_path / "a b").iterdir():
        offsets = sorted(row.offset for row in actual if row.file.endswith(file.name))
        data = file.read_bytes()
        members = [data[start:end] for start, end in zip(offsets, [*offsets[1:], None])]
        assert members and all(
            gzip.decompress(m).startswith(b"WARC/1.1\r\n") for m in members
        )


def test_reports_corrupt_records_and_continues_reading(spark, tmp_path):
    # These archives are synthetic and deliberately corrupted.
    sha1_header = (
        "WARC-Block-Digest: sha1:"
        + base64.b32encode(hashlib.sha1(b"first").digest()).decode()
    )
    corrupted = bytearray(make_warc_record(b"flipped"))
    corrupted[20] ^= 0xFF
    members = [
        (make_warc_record(b"first", sha1_header), None),
        (make_warc_record(b"other", sha1_header), "warc-block-digest doesn't match"),
        (
            make_warc_record(b"x", "WARC-Payload-Digest: sha256:00"),
            "warc-payload-digest doesn't match",
        ),
        (
            make_warc_record(b"short", length=9),
            "Content-Length doesn't frame the record",
        ),
        (gzip.compress(b"text"), "not a WARC record"),
        (bytes(corrupted), "damaged gzip member"),
        (make_warc_record(b"last"), None),
        (make_warc_record(b"cut")[:-5], "damaged gzip member"),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(member for member, _ in members))
    actual = read_warc(spark, str(tmp_path)).orderBy("offset").collect()
    assert [row.problem for row in actual] == [problem for _, problem in members]
    assert [row.payload for row in actual if not row.problem] == [b"first", b"last"]


def test_empty_input_writes_empty_directory(spark, tmp_path):
    write_warc(pages(spark, []), str(tmp_path / "none"))
    assert read_warc(spark, str(tmp_path / "none")).count() == 0
