"""Web archives with a shared Zstandard dictionary.

Each task writes the pages it holds to an archive of its own: a dictionary built from its
first records, in a leading skippable frame, then every record compressed on its own.
Pages whose payload another page also has are archived once; the others refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.linking import stored
from quayside.session import fresh_dir
from quayside.sources.tables import read_table

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 32 << 10
SAMPLE_BYTES = 2 << 20  # what a dictionary is built from
PIECE_BYTES = 128 << 10  # of one record at most, so that a few long ones don't fill the sample
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit of ``refers_to``."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\s\x00-\x1f]", lambda c: f"%{ord(c[0]):02X}", url or "urn:unknown"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block)}
    if refers_to is not None:
        fields |= {"WARC-Profile": REVISIT, "WARC-Refers-To": _name(refers_to)}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n").encode() + block + b"\r\n\r\n"


def write_archive(records: Iterator[bytes], folder: str) -> tuple[str, int]:
    """Write records to a new archive in ``folder``; its path and number of records. Where
    records are too few to train a dictionary on, their own text is the dictionary."""
    first, size = [], 0
    for record in records:
        first.append(record)
        size += min(len(record), PIECE_BYTES)
        if size >= SAMPLE_BYTES:
            break
    pieces = [record[:PIECE_BYTES] for record in first]
    try:
        shared = zstandard.train_dictionary(DICTIONARY_BYTES, pieces)
    except zstandard.ZstdError:
        content = b"".join(pieces)[:DICTIONARY_BYTES]
        shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if content else None
    packer = zstandard.ZstdCompressor(dict_data=shared)
    path, count = f"{folder}/{uuid.uuid4().hex}.warc.zst", 0
    store, place = fs.FileSystem.from_uri(path)
    store.create_dir(place.rpartition("/")[0], recursive=True)
    with store.open_output_stream(place, compression=None) as out:
        if shared:
            data = shared.as_bytes()
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
        for record in chain(first, records):
            out.write(packer.compress(record))
            count += 1
    return path, count


def read_archive(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and block of every record of an archive, one at a time."""
    store, place = fs.FileSystem.from_uri(path)
    with store.open_input_stream(place, compression=None) as source:
        head, shared = source.read(8), None
        if len(head) == 8 and struct.unpack("<II", head)[0] == DICTIONARY_FRAME:
            shared = zstandard.ZstdCompressionDict(source.read(struct.unpack("<II", head)[1]))
            head = b""
        frames = _Joined(head, source)
        text = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=shared).stream_reader(
            frames, read_across_frames=True), 1 << 16)
        while text.readline():
            fields = {}
            while line := text.readline().strip():
                name, _, value = line.decode().partition(": ")
                fields[name] = value
            block = text.read(int(fields["Content-Length"]))
            text.read(4)
            yield fields, block


class _Joined:
    """Bytes already read, then the rest of their stream."""

    def __init__(self, head: bytes, rest):
        self.head, self.rest = head, rest

    def read(self, size: int = -1) -> bytes:
        head, self.head = self.head, b""
        return head or self.rest.read(size)


def archive_pages(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write a record for every page (page_id, url, html) to archives in ``folder``, which all
    machines must reach; returns the archives (path, records) that make up the result.

    Of pages with equal payloads of at least ``min_bytes`` bytes, that with the largest
    page_id is a response and the others revisit it. A null html is an empty payload, a
    null url an unknown one; a row without a page_id is a response. page_id is a key:
    repeated rows of the largest one are responses all. Other columns are ignored. Archives
    of lost tasks stay in the folder but are not in the result.
    """
    payload = F.coalesce("html", F.lit(""))
    digests = pages.select("page_id", F.sha2(payload.cast("binary"), 256).alias("digest"), F.octet_length(payload).alias("size"))
    digests = digests.where((F.col("size") >= min_bytes) & F.col("page_id").isNotNull())
    copies = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = (digests.join(copies, "digest").where("page_id <> refers_to")
                .select(F.col("page_id").alias("revisit_id"), "refers_to").distinct())
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records = (warc_record(None if pd.isna(p) else int(p), url, (html or "").encode(), None if pd.isna(r) else int(r), date)
                   for batch in batches
                   for p, url, html, r in zip(batch["page_id"], batch["url"], batch["html"], batch["refers_to"]))
        for first in records:
            yield pd.DataFrame([write_archive(chain([first], records), folder)], columns=["path", "records"])

    return stored(pages.select("page_id", "url", "html")
                  .join(revisits, F.col("page_id") == F.col("revisit_id"), "left")
                  .select(F.col("page_id").cast("string"), "url", "html", F.col("refers_to").cast("string"))
                  .mapInPandas(write, "path string, records long"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """What the archives hold of each page, without the payloads themselves."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = lambda name: int(name[10:-1]) if name and name[10:-1] else None
        for batch in batches:
            for path in batch["path"]:
                rows = []
                for fields, block in read_archive(path):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    size = int(re.search(rb"Content-Length: (\d+)", head)[1])
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if fields["WARC-Type"] == "response" and (
                            len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
                        raise ValueError(f"damaged record {fields['WARC-Record-ID']} in {path}")
                    rows.append((number(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"],
                                 number(fields.get("WARC-Refers-To"))))
                yield pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
                                   ).astype({"page_id": "Int64", "refers_to": "Int64"})

    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.repartition(tasks, "path").mapInPandas(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all crawled pages under the shared work folder and read the archives back."""
    return read_archives(archive_pages(read_table(spark, source_dir, "pages"), fresh_dir(spark, "warc")))
