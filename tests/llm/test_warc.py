import gzip
import hashlib
import random
import re

import pytest
from pyspark.errors import PythonException

from tests.llm.support import (
    generate_words,
    read_stored_rows,
    table,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal
from touchline.errors import InputError
from touchline.llm.warc import read_warc, warc_round_trip, write_warc

PAGES_SCHEMA = "page_id bigint, url string, html string"


def read_archive_bytes(archive_dir):
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


def test_round_trip_preserves_edge_case_rows_and_revisit_records(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    # Synthetic value, used as both URL and HTML, that mimics a WARC record boundary.
    fake_header = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n"
    pages = [
        (-3, "a", large_html, "revisit", 7),
        (-3, "a", large_html, "revisit", 7),
        (None, "b", large_html, "revisit", 7),
        (7, "c", large_html, "response", None),
        (7, "c", large_html, "response", None),
        (1, None, None, "response", None),
        (2, "", "", "response", None),
        (3, "d", small_html, "response", None),
        (4, "d", small_html, "response", None),
        (5, fake_header, fake_header, "response", None),
        (6, "e", "long " * 1_000_000, "response", None),
    ]
    write_warc(
        add_conflicting_columns(table(spark, PAGES_SCHEMA, pages), "key payload shard"),
        str(tmp_path),
    )
    records_df = read_warc(spark, str(tmp_path))
    expected = []
    for page_id, _, html, record_type, refers_to in pages:
        payload = (html or "").encode()
        payload_metadata = len(payload), hashlib.sha1(payload).hexdigest()
        expected.append(
            (
                page_id,
                record_type,
                refers_to,
                *payload_metadata,
                None if refers_to else payload,
            )
        )
    assert_rows_equal(
        records_df.drop("url", "record_id", "refers_to_record", "file"), expected
    )
    records_by_id = {row.record_id: row for row in records_df.collect()}
    assert len(records_by_id) == len(pages)
    assert {
        records_by_id[r.refers_to_record].page_id
        for r in records_by_id.values()
        if r.refers_to
    } == {7}
    assert {row.url for row in records_by_id.values() if row.page_id in (1, 2)} == {
        None,
        "",
    }


def test_output_files_are_sorted_rolled_by_size_and_deterministic(spark, tmp_path):
    rng = random.Random(10)
    rows = [
        (n, f"https://example.com/{n}", " ".join(generate_words(rng, 200)))
        for n in range(-100, 300)
    ]
    size_options = {"file_bytes": 20_000, "shard_bytes": 150_000}
    manifest = write_warc(
        table(spark, PAGES_SCHEMA, rows), str(tmp_path / "one"), **size_options
    ).collect()
    write_warc(
        table(spark, PAGES_SCHEMA, rows[::-1]).repartition(5),
        str(tmp_path / "two"),
        **size_options,
    )
    files = read_archive_bytes(tmp_path / "one")
    assert files == read_archive_bytes(tmp_path / "two")
    assert 1 < len({name.split("-")[1] for name in files}) < len(files)
    assert max(map(len, files.values())) < 22_000
    assert {row.file: row.sha256 for row in manifest} == {
        name: hashlib.sha256(content).hexdigest() for name, content in files.items()
    }
    page_ids = re.findall(
        rb"\nPage-ID: (\S+)", gzip.decompress(b"".join(files.values()))
    )
    assert list(map(int, page_ids)) == list(range(-100, 300))
    assert not list((tmp_path / "one").glob(".*.open"))


def test_manifest_marks_archive_complete_and_corruption_is_detected(spark, tmp_path):
    archive_dir = str(tmp_path)
    pages_df = table(spark, PAGES_SCHEMA, [(1, "a", "some text")])
    # Simulate partial files left by an interrupted run.
    for name in ("part-00000-00000.warc.gz", "part-00009-00000.warc.gz"):
        (tmp_path / name).write_bytes(b"half a file")
    with pytest.raises(InputError, match="no finished archive"):
        read_warc(spark, archive_dir)
    warc_path = tmp_path / write_warc(pages_df, archive_dir).first().file
    assert read_warc(spark, archive_dir).count() == 1
    with pytest.raises(InputError, match="already holds"):
        write_warc(pages_df, archive_dir)
    warc_path.write_bytes(
        gzip.compress(gzip.decompress(warc_path.read_bytes()).replace(b"some", b"same"))
    )
    with pytest.raises(PythonException, match="does not match"):
        read_warc(spark, archive_dir).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert write_warc(table(spark, PAGES_SCHEMA, []), str(tmp_path)).isEmpty()
    assert read_warc(spark, str(tmp_path)).isEmpty()


def test_round_trip_preserves_stored_pages_and_duplicates(spark, medium, tmp_path):
    rows = read_stored_rows(medium, "pages", "page_id", "url", "html")
    duplicate_html = [html for *_, html in rows[:20]] + ["é" * 500, "x" * 999, None]
    rows += [
        (sign * (10**6 + n), None, html)
        for n, html in enumerate(duplicate_html)
        for sign in (1, -1)
    ]
    pages_df = table(spark, "page_id bigint, url string, html string", rows)
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = max(row[0] for row in rows if row[2] == html)
        is_revisit = len(payload) >= 1000 and canonical_id != page_id
        record = ("revisit", canonical_id) if is_revisit else ("response", None)
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record)
        )
    assert_rows_equal(warc_round_trip(spark, str(tmp_path)), expected)
