"""Archives must give back every page, and damage must be noticed."""

import base64
import gzip
import hashlib
import io
import random

import pytest

from tillstar.llm import warc
from tillstar.llm.tables import new_file_folder


def test_records_round_trip():
    rng = random.Random(2)
    payloads = [b"", b"x", b"\r\n\r\n", rng.randbytes(300_000), b"a" * 2_000_000, b"end\r\n\r\n"]
    data = b"".join(warc.record(i, f"http://h/ä {i}\n", p, None, "d") for i, p in enumerate(payloads))
    assert [p for _, _, p in warc.read_records(io.BytesIO(data))] == payloads
    assert gzip.decompress(data).count(b"WARC/1.1\r\n") == len(payloads)


def test_damage_is_noticed():
    good = gzip.decompress(warc.record(1, None, b"payload", None, "d"))
    bad = gzip.compress(good.replace(b"payload", b"pay1oad"))
    with pytest.raises(ValueError, match="digest"):
        list(warc.read_records(io.BytesIO(bad)))
    with pytest.raises(ValueError, match="ends within"):
        list(warc.read_records(io.BytesIO(warc.record(1, None, b"payload", None, "d")[:-20])))


@pytest.mark.parametrize("least", [0, 3])
def test_tables(spark, least):
    html = ["aaaa", "b", None, "aaaa", "", "é" * 70_000, "b", "aaaa"]  # made up for this test
    pages = spark.createDataFrame([(10 - i, None if i % 2 else "http://x/", h, "c") for i, h in enumerate(html)], "page_id long, url string, html string, sha1 string")
    rows = {r.page_id: tuple(r)[1:] for r in warc.read_archives(warc.write_archives(pages, new_file_folder(spark, "test"), least)).collect()}
    expected = {}
    for i, h in enumerate(html):
        payload = (h or "").encode()
        first = min(10 - k for k, other in enumerate(html) if (other or "") == (h or ""))
        revisit = first != 10 - i and len(payload) >= least
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected[10 - i] = (len(payload), digest, "revisit" if revisit else "response", first if revisit else None)
    assert rows == expected
    assert warc.read_archives(warc.write_archives(pages.limit(0), new_file_folder(spark, "test"))).collect() == []
