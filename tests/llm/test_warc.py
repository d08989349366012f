"""Test exact WARC round trips and compatibility with other readers. All pages are synthetic."""

import re
from collections import Counter

import pytest
import zstandard

from countwise.llm import warc
from tests.llm.corpus import generate_text, table

SCHEMA = "page_id long, url string, html string"
DUPLICATE_CONTENT = "é" * 50
PAGES = [
    *((i, f"http://example.org/{i}", generate_text(i, 80)) for i in range(40)),
    *(
        (i, f"http://example.org/{i}", DUPLICATE_CONTENT)
        for i in [*range(100, 160), None]
    ),
    (200, "http://example.org/a: b", "x" * 99),
    (201, None, "x" * 99),
    (202, "", None),
    (203, "http://example.org/\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (204, "http://example.org/long", generate_text(204, 30_000)),
    (205, "http://example.org/twice", generate_text(205, 80)),
    (205, "http://example.org/twice", generate_text(205, 80)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("archives") / "crawl é 1"
    pages = table(spark, PAGES, SCHEMA)
    warc.write_archive(pages, str(path), frame_bytes=3000, bundle_bytes=20_000)
    return path


def test_pages_round_trip_and_duplicates_become_revisit_records(spark, archive):
    records = warc.read_archive(spark, str(archive)).collect()
    by_id = {record.record_id: record for record in records}
    actual = [
        (r.page_id, r.url, bytes(by_id[r.refers_to or r.record_id].payload))
        for r in records
    ]
    assert Counter(actual) == Counter(
        (page_id, url and url.replace("\r\n", "%0D%0A"), (html or "").encode())
        for page_id, url, html in PAGES
    )
    revisits = [record for record in records if record.record_type == "revisit"]
    originals = {record.page_id: by_id[record.refers_to].page_id for record in revisits}
    assert originals == dict.fromkeys([*range(101, 160), None], 100)


def test_bundles_decode_sequentially_as_standard_warc(archive):
    n_records = 0
    for bundle in (archive / "bundles").iterdir():
        with zstandard.ZstdDecompressor().stream_reader(bundle.read_bytes()) as stream:
            rest = stream.readall()
        while rest:
            header, rest = rest.split(b"\r\n\r\n", 1)
            length = int(re.search(rb"\r\nContent-Length: (\d+)", header)[1])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and rest[length : length + 4] == b"\r\n\r\n"
            )
            rest = rest[length + 4 :]
            n_records = n_records + 1
    assert n_records == len(PAGES)


def test_indexed_read_skips_other_frames_and_orphaned_bundles(spark, tmp_path):
    path = tmp_path / "archive"
    index = warc.write_archive(
        table(spark, PAGES[:40], SCHEMA), str(path), frame_bytes=1
    )
    filtered_index = index.filter("frame = 2")
    # Corrupt the first frame of each bundle and simulate a partial file left by a failed task.
    for bundle in (path / "bundles").iterdir():
        bundle.write_bytes(bytes(40) + bundle.read_bytes()[40:])
    (path / "bundles" / "unfinished.warc.zst").write_bytes(b"half a fra")
    records = warc.read_archive(spark, str(path), filtered_index).collect()
    assert records and all(
        bytes(r.payload).decode() == PAGES[r.page_id][2] for r in records
    )


def test_empty_archive_round_trips_and_overwrite_is_rejected(spark, tmp_path):
    path = str(tmp_path / "archive")
    pages = table(spark, [], SCHEMA)
    warc.write_archive(pages, path)
    assert warc.read_archive(spark, path).collect() == []
    with pytest.raises(FileExistsError):
        warc.write_archive(pages, path)
