import base64
import hashlib
import io
import time

import pytest

from adfunnel.llm.web_archive import MAGIC, candidate_exits, read_archives, records_from, write_archives
from adfunnel.session import work_dir

# made-up pages that imitate the start of a record, alone, with a length, and as a whole record
FAKE = "<p>\r\n\r\nWARC/1.0\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
PAGES = [(5, "http://a/\r\nX: y", "<p>same</p>"), (3, "http://b/", "<p>same</p>"), (9, None, "<p>same</p>"), (1, "http://c/", None), (2, "http://d/", ""),
         (4, "http://e/", "WARC/1.0\r\n"), (6, "http://f/", FAKE), (7, "http://g/", FAKE * 20), (8, "http://h/", "é😀" * 5000), (10, "http://i/", "x")]


def expected(pages, least=0):
    rows = []
    for i, _, html in pages:
        data = (html or "").encode()
        first = min(j for j, _, h in pages if (h or "") == (html or "") and j is not None)
        again = len(data) >= least and i is not None and i > first
        rows.append((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if again else "response", first if again else None))
    return sorted(rows, key=str)


@pytest.mark.parametrize(("range_bytes", "least"), [(1 << 25, 0), (97, 0), (2000, 8)])
def test_archives_round_trip(spark, range_bytes, least):
    path = work_dir(spark, "archives")
    write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(2), path, min_revisit_bytes=least)
    got = read_archives(spark, path, range_bytes).collect()
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got), key=str) == expected(PAGES, least)
    assert {r.url for r in got} >= {"http://a/%0D%0AX: y", "http://b/", ""}


def test_null_ids_repeated_rows_extra_columns_and_no_rows(spark):
    pages = [(2, "u", "h", "d"), (2, "u", "h", "d"), (None, "u", "h", "d")]
    path = work_dir(spark, "archives")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string, digest string"), path)
    assert sorted(((r.page_id, r.record_type) for r in read_archives(spark, path).collect()), key=str) == [(2, "response"), (2, "response"), (None, "response")]
    path = work_dir(spark, "archives")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_archives(spark, path).count() == 0


@pytest.mark.parametrize("range_bytes", [1 << 25, 300_000])
def test_a_very_long_url_hides_no_page(spark, range_bytes):
    pages = [(1, "http://a/", "<p>a"), (2, "data:," + "x" * 1_500_000, "<p>b"), (3, "http://c/", "<p>c")]
    path = work_dir(spark, "archives")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), path)
    assert sorted((r.page_id, len(r.url)) for r in read_archives(spark, path, range_bytes).collect()) == [(i, len(url)) for i, url, _ in pages]


def test_a_broken_record_is_an_error():
    record = b"WARC/1.0\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    for broken in (b"WARC/1.0\r\nContent-Le", b"WARC/1.0\r\nX: y\r\n\r\n", b"something else"):  # corrupted on purpose
        with pytest.raises(ValueError, match=f"at {len(record)},"):
            list(records_from(io.BytesIO(record + broken), 0, len(record + broken)))


def test_many_imitation_headers_end_soon():
    data = MAGIC + b"Content-Length: 2\r\n\r\nhi\r\n\r\n" + (MAGIC + b"X: y\r\n") * 100_000  # made up: none of these is a record
    start = time.time()
    assert [place for place, _ in candidate_exits(io.BytesIO(data), 0, len(data))] == []
    assert time.time() - start < 30
