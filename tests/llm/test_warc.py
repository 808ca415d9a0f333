"""WARC archives: an exact round trip, with revisits worked out in plain Python."""

import hashlib

import pytest

from postscape.llm.warc import read_archives, write_archives
from postscape.session import new_run_dir


def expected(rows):
    groups = {}
    for page_id, url, html in rows:
        if len((html or "").encode()) >= 1000:
            groups.setdefault(html, []).append((page_id is not None, page_id, url is not None, url))
    out, used = [], set()
    for page_id, url, html in rows:
        data = (html or "").encode()
        best = max(groups.get(html, [()]))
        original = not best or ((page_id, url) == (best[1], best[3]) and html not in used)
        if best and original:
            used.add(html)
        out.append((page_id, hashlib.sha1(data).hexdigest(), len(data), "response" if original else "revisit",
                    None if original else best[1], html or ""))
    return sorted(out, key=repr)


def round_trip(spark, rows):
    out = new_run_dir(spark, "warc-test")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), out)
    back = read_archives(spark, out, with_payload=True)
    return sorted((tuple(r) for r in back.select("page_id", "payload_digest", "payload_bytes", "record_type",
                                                 "refers_to", "payload").collect()), key=repr)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_tables_round_trip(spark, request, folder):
    pages = spark.read.parquet(f"{request.getfixturevalue(folder)}/pages.parquet")
    rows = [tuple(r) for r in pages.select("page_id", "url", "html").collect()]
    assert round_trip(spark, rows) == expected(rows)


def test_odd_payloads_round_trip(spark):
    big, tricky = "ü" * 600, "a\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 40
    rows = [(1, "http://a b/\r\nx", big), (2, "u", big), (2, "u", big), (3, None, "same"), (4, None, "same"),
            (5, "v", None), (6, "v", ""), (7, "v", tricky), (8, "v", tricky), (None, None, big),
            (9, "v", "é" * 499 + "x"), (10, "v", "é" * 499 + "x"), (11, "v", "z" * 3_000_000)]
    assert round_trip(spark, rows) == expected(rows)


def test_empty_table(spark):
    assert round_trip(spark, []) == []
