"""Web archives as seekable Zstandard bundles.

Every task writes one bundle: WARC records gathered into frames of about a megabyte, each compressed by itself, and a
table of the frames' sizes at the end, in a frame that decompressors skip.  An index table maps each record
identifier to its bundle, frame and place in the frame, so one record costs one small read and any number of tasks
can read a bundle together.  Payloads that occur more than once are stored once and referred to elsewhere.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import run_dir, shared_dir
from kestrel.sources.tables import read_table, spread

#: Uncompressed bytes after which a frame is closed.
FRAME = 1 << 20
#: Payloads shorter than this are stored each time.
LEAST_SHARED = 1_000
#: Of the seekable format: a skippable frame, and the number that ends the file.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
FOOTER = struct.Struct("<IBI")  # number of frames, flags, SEEKABLE
INDEX = "record_id string, bundle string, frame int, at int, n_bytes int"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def record(record_id: str, uri: str | None, date: str, payload: bytes, refers_to: str | None) -> bytes:
    """A WARC/1.1 response record, or a revisit record if it refers to another one."""
    block = HTTP if refers_to else HTTP + payload
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((uri or "").split()),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to:
        headers |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": f"<{refers_to}>",
            "X-Payload-Length": str(len(payload)),
        }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value)
    return b"WARC/1.1\r\n" + lines.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"


def parse(data: bytes, at: int = 0) -> tuple[dict[str, str], bytes, int]:
    """(headers, payload, end) of the record that starts at ``at``."""
    split = data.index(b"\r\n\r\n", at)
    headers = dict(line.split(": ", 1) for line in data[at:split].decode("utf-8").split("\r\n")[1:])
    begin = split + 4
    end = begin + int(headers["Content-Length"])
    return headers, data[data.index(b"\r\n\r\n", begin) + 4 : end], end + 4


class BundleWriter:
    """Writes records to a bundle and remembers where they are."""

    def __init__(self, folder: str):
        system, path = fs.FileSystem.from_uri(folder)
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        self.out = system.open_output_stream(f"{path}/{self.name}", compression=None)
        self.frames, self.held, self.size, self.index = [], [], 0, []

    def add(self, record_id: str, data: bytes) -> None:
        self.index.append((record_id, self.name, len(self.frames), self.size, len(data)))
        self.held.append(data)
        self.size += len(data)
        if self.size >= FRAME:
            self.close_frame()

    def close_frame(self) -> None:
        if self.held:
            packed = zstandard.ZstdCompressor(level=3).compress(b"".join(self.held))
            self.out.write(packed)
            self.frames.append((len(packed), self.size))
            self.held, self.size = [], 0

    def close(self) -> None:
        self.close_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames) + FOOTER.pack(len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()

    def take_index(self) -> pd.DataFrame:
        rows, self.index = self.index, []
        return pd.DataFrame(rows, columns=["record_id", "bundle", "frame", "at", "n_bytes"])


class BundleReader:
    """Reads single frames of a bundle."""

    def __init__(self, folder: str, name: str):
        system, path = fs.FileSystem.from_uri(folder)
        self.file = system.open_input_file(f"{path}/{name}")
        size = self.file.size()
        n, _, magic = FOOTER.unpack(self.file.read_at(FOOTER.size, size - FOOTER.size))
        if magic != SEEKABLE:
            raise ValueError(f"{name} has no table of frames")
        sizes = struct.unpack(f"<{2 * n}I", self.file.read_at(8 * n, size - FOOTER.size - 8 * n))
        self.frames, at = [], 0
        for packed in sizes[::2]:
            self.frames.append((at, packed))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at))


def write_bundles(records: DataFrame, folder: str, date: datetime | None = None) -> None:
    """Writes (record_id, uri, payload, refers_to) as bundles into ``folder``, and their index as its table ``index``.

    A bundle's name is new in every attempt and its records enter the index only if the attempt succeeds, so repeated
    tasks do no harm.  ``folder`` is a URI or absolute path that all executors reach and pyarrow's file systems open; for
    HDFS that takes libhdfs on the executors.  Null payloads are stored as empty ones.
    """
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer = None
        for batch in batches:
            writer = writer or BundleWriter(folder)
            for row in batch.itertuples(index=False):
                writer.add(row.record_id, record(row.record_id, row.uri, stamp, bytes(row.payload or b""), row.refers_to))
            yield writer.take_index()
        if writer:
            writer.close()

    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    records.select("record_id", "uri", "payload", "refers_to").mapInPandas(write, INDEX).write.parquet(f"{folder}/index")


def read_bundles(spark: SparkSession, folder: str, index: DataFrame | None = None) -> DataFrame:
    """(record_id, record_type, refers_to, payload, payload_bytes, payload_sha1) of all records, or of those in ``index``.

    Frames are the unit of work: each is read and decompressed once, by whichever task gets it.  The payload of a
    revisit is null; its size and digest are those of the payload it refers to.
    """
    wanted = spark.read.parquet(f"{folder}/index") if index is None else index
    frames = wanted.groupBy("bundle", "frame").agg(F.sort_array(F.collect_list("at")).alias("places"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader, name = None, None
        for batch in batches:
            for bundle, number, places in batch.sort_values(["bundle", "frame"]).itertuples(index=False):
                if bundle != name:
                    reader, name = BundleReader(folder, bundle), bundle
                data, rows = reader.frame(number), []
                for at in places:
                    headers, payload, _ = parse(data, at)
                    revisit = headers["WARC-Type"] == "revisit"
                    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:"))
                    if not revisit and hashlib.sha1(payload).digest() != digest:
                        raise ValueError(f"damaged record {headers['WARC-Record-ID']} in {bundle}")
                    rows.append((
                        headers["WARC-Record-ID"][1:-1], headers["WARC-Type"], headers["WARC-Refers-To"][1:-1] if revisit else None,
                        None if revisit else payload, int(headers["X-Payload-Length"]) if revisit else len(payload), digest.hex(),
                    ))
                yield pd.DataFrame(rows, columns=["record_id", "record_type", "refers_to", "payload", "payload_bytes", "payload_sha1"])

    return frames.repartition("bundle", "frame").mapInPandas(read, "record_id string, record_type string, refers_to string, payload binary, payload_bytes long, payload_sha1 string")


def with_shared_payloads(pages: DataFrame, page_id: str, payload: str, least: int = LEAST_SHARED) -> DataFrame:
    """Adds ``original``: for all but the last of the pages with an equal payload of at least ``least`` bytes that page's id.

    Pages with the largest id of their payload, several if the id is repeated, keep null, and so do smaller payloads.
    """
    shared_dir(pages.sparkSession)
    key = F.coalesce(F.col(page_id).cast("string"), F.lit("")).alias("page_key")
    digest = F.when(F.length(payload) >= least, F.sha1(payload)).alias("digest")
    digests = pages.select(F.col(page_id).alias("page"), key, digest).where("digest is not null")
    # from its checkpoint this joins by a plain exchange, so that the pages of a frequent payload can be split over tasks
    last = digests.groupBy("digest").agg(F.max("page").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n").checkpoint()
    others = digests.join(last, "digest").where(~F.col("page").eqNullSafe(F.col("original"))).select("page_key", "digest", "original").distinct()
    # payloads move by page, so copies of one are spread evenly
    return pages.select("*", key, digest).join(others, ["page_key", "digest"], "left").drop("page_key", "digest")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every page to an archive and reports what the archive holds of it."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", F.col("url").alias("uri"), F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    name = lambda number: F.concat(F.lit("urn:page:"), number.cast("string"))
    shared = with_shared_payloads(spread(pages), "page_id", "payload")
    folder = run_dir(spark, "warc")
    write_bundles(shared.select(F.coalesce(name(F.col("page_id")), F.lit("urn:page:")).alias("record_id"), "uri", "payload", name(F.col("original")).alias("refers_to")), folder)
    number = lambda column: F.nullif(F.substring_index(column, ":", -1), F.lit("")).cast("long")
    return read_bundles(spark, folder).select(
        number("record_id").alias("page_id"), "payload_bytes", F.col("payload_sha1").alias("payload_digest"), "record_type", number("refers_to").alias("refers_to"),
    )
