"""Archives read back as they were written, from made-up pages."""

import hashlib
import os

import pytest
import zstandard

from loanbook.llm.warc import SKIPPABLE, read_archive, read_archives, write_archives
from loanbook.session import fresh_dir


def test_pages_survive_the_round_trip(spark):
    page = "<p>" + "same text " * 30
    rows = [(3, "http://a/é?x", page), (1, None, page), (2, "http://b/\r\nx", page), (4, "c", "short"), (5, "c", "short"),
            (6, "d", None), (7, "e", ""), (8, "f", "\r\n\r\nWARC/1.1\r\n" * 400_000), (8, "f", "other 8"), (None, "g", "no id"), (None, "g", page)]
    rows += [(n, "h", f"<p>page {n} {n * n}") for n in range(100, 900)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as digest").repartition(3)
    archives = write_archives(pages, fresh_dir(spark, "test-warc"), max_bytes=10_000)
    assert archives.count() > 3
    found = sorted(((None if r.id is None else int(r.id), r.payload_bytes, r.payload_digest, r.record_type,
                     r.refers_to, None if r.payload is None else bytes(r.payload)) for r in read_archives(archives).collect()), key=str)
    expected = []
    for n, _, html in rows:
        data = (html or "").encode()
        revisit = html == page and n != 1
        expected.append((n, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response",
                         "1" if revisit else None, None if revisit else data))
    assert found == sorted(expected, key=str)


def test_each_record_is_a_frame_after_the_dictionary(spark):
    pages = spark.createDataFrame([(1, "u", "x" * 500), (2, "u", "y" * 500)], "page_id long, url string, html string").coalesce(1)
    path = write_archives(pages, fresh_dir(spark, "test-warc")).first().path
    path = path.removeprefix("file://")
    with open(path, "rb") as file:
        data = file.read()
    assert data[:4] == SKIPPABLE
    start = 8 + int.from_bytes(data[4:8], "little")
    dictionary = zstandard.ZstdCompressionDict(zstandard.ZstdDecompressor().decompress(data[8:start]))
    frame = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
    assert frame.decompress(data[start:]) == next(read_archive(path)) and frame.unused_data
    with open(os.path.join(os.path.dirname(path), "cut.warc.zst"), "wb") as file:
        file.write(data[:-5])
    with pytest.raises(ValueError):
        list(read_archive(file.name))


def test_no_pages_make_no_archives(spark):
    archives = write_archives(spark.createDataFrame([], "page_id long, url string, html string"), fresh_dir(spark, "test-warc"))
    assert archives.count() == 0 and read_archives(archives).count() == 0
