import hashlib
import os
import random
from datetime import datetime

import pytest
import zstandard
from pyspark.sql import functions as F

from kestrel.llm import warc


def expected(pages):
    """(id, size, digest, type, original) of (id, url, html) rows whose ids differ."""
    data = [(i, (h or "").encode()) for i, _, h in pages]
    last = {d: max(i for i, other in data if other == d) for _, d in data}
    own = lambda i, d: len(d) < 1_000 or i == last[d]
    return sorted((i, len(d), hashlib.sha1(d).hexdigest(), "response" if own(i, d) else "revisit", None if own(i, d) else last[d]) for i, d in data)


def archived(spark, folder):
    return sorted(tuple(r) for r in warc.archived_pages(spark, str(folder)).collect())


def test_round_trip_of_built_pages(spark, tmp_path):
    long = "é" * 500
    pages = [(i, f"http://a.b/{i}", long) for i in range(30)] + [(50 + i, None, "x" * 999) for i in range(3)]
    pages += [(60, "http://a.b/ c\r\nd", None), (61, "", ""), (62, "http://ü.de", "\r\n\r\nWARC/1.1\r\n"), (-3, "u", "".join(random.Random(1).choices("abcd", k=3_000_000)))]
    spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3).write.parquet(f"{tmp_path}/pages.parquet")
    assert archived(spark, tmp_path) == expected(pages)


def test_pages_table(spark, odd):
    rows = [(r.page_id, r.url, r.html) for r in spark.read.parquet(f"{odd}/pages.parquet").collect()]
    assert archived(spark, odd) == expected(rows)


def test_bundles_are_plain_archives_and_records_are_found_alone(spark, tmp_path):
    folder = f"file://{tmp_path}/archive"
    records = spark.range(4_000).select(F.concat(F.lit("urn:r:"), "id").alias("record_id"), F.lit("http://a.b").alias("uri"), F.repeat(F.sha2(F.col("id").cast("string").cast("binary"), 256), F.lit(20)).cast("binary").alias("payload"), F.lit(None).cast("string").alias("refers_to"))
    warc.write_bundles(records.coalesce(2), folder, datetime(2025, 1, 2))
    total = 0
    for name in os.listdir(f"{tmp_path}/archive"):
        if name.endswith(".warc.zst"):
            with open(f"{tmp_path}/archive/{name}", "rb") as f:
                data, at = zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True).read(), 0
            while at < len(data):
                headers, payload, at = warc.parse(data, at)
                assert headers["WARC-Date"] == "2025-01-02T00:00:00Z" and len(payload) == 1280
                total += 1
    assert total == 4_000
    index = spark.read.parquet(f"{folder}/index")
    assert index.agg(F.max("frame")).first()[0] > 0
    one = warc.read_bundles(spark, folder, index.where("record_id = 'urn:r:3210'")).collect()
    assert [bytes(r.payload).decode() for r in one] == [hashlib.sha256(b"3210").hexdigest() * 20]


def test_damage_is_noticed(tmp_path):
    writer = warc.BundleWriter(f"file://{tmp_path}")
    writer.add("urn:r:1", warc.record("urn:r:1", "u", "d", b"payload", None))
    writer.close()
    path = tmp_path / writer.name
    path.write_bytes(path.read_bytes()[:-1] + b"\0")
    with pytest.raises(ValueError, match="no table of frames"):
        warc.BundleReader(f"file://{tmp_path}", writer.name)


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert archived(spark, tmp_path) == []


def test_originals_of_shared_payloads(spark):
    big, small = b"x" * 2000, b"y" * 10
    rows = [(n, big) for n in range(50)] + [(49, big), (None, big), (60, small), (61, small), (70, big + b"z"), (70, big)]
    pages = spark.createDataFrame(rows, "number long, payload binary")
    told = warc.with_shared_payloads(pages, "number", "payload")
    assert told.columns == ["number", "payload", "original"]
    expected = [(n, len(p), 70 if p == big and n != 70 else None) for n, p in rows]
    assert sorted(((r.number, len(r.payload), r.original) for r in told.collect()), key=str) == sorted(expected, key=str)
