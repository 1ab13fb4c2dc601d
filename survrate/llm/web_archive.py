"""Web archives with a two-level capture index.

Pages are sorted by a key that starts with the host in reverse, so one site's
captures lie together.  Each task writes an archive of its stretch of keys and
an index beside it: the sorted captures in compressed blocks, and a directory
with the first key of each block.  To find a capture, the directory is searched
by bisection, one block is read, and then only the record itself.

Of pages with equal payloads, one is stored whole; the others are short
records that refer to it.

Files are written and read through Arrow's file systems, so the folder may be
any that it knows (``file``, ``hdfs``, ``s3``, ``gs``).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from survrate.llm.tables import stored

#: Captures in one compressed block of an index.
BLOCK_CAPTURES = 500
MAX_ARCHIVES = 10_000
_RECORD_ID = "urn:page:"


def url_key(url: str):
    """Sort key of a URL column: reversed host, then the rest; empty for null."""
    bare = F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.lower(F.regexp_extract(bare, r"^[^/?#]*", 0))
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"),
                    F.regexp_extract(bare, r"(?s)^[^/?#]*(.*)$", 1))


def _capture_key(url: str, page_id: str):
    """The URL's key and the page_id: unique per page, so a frequent URL can be spread."""
    return F.concat(url_key(url), F.lit(" "), F.coalesce(F.col(page_id).cast("string"), F.lit("")))


def _record(page_id: int | None, url: str | None, html: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit keeps the length of its payload, but not the payload."""
    revisit, payload = refers_to is not None, html.encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{_RECORD_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": "".join((url or "").splitlines()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        fields["WARC-Refers-To"] = f"<{_RECORD_ID}{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return gzip.compress(head.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def _parsed(record: bytes) -> tuple[int | None, int, str, str, int | None]:
    """page_id, payload bytes, payload digest, type and referred page of a record."""
    head, _, rest = gzip.decompress(record).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    if fields["WARC-Type"] == "revisit":
        length = int(http.decode().rpartition("Content-Length: ")[2])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")

    def page(name: str) -> int | None:
        number = fields.get(name, "").strip("<>").removeprefix(_RECORD_ID)
        return int(number) if number else None

    return page("WARC-Record-ID"), length, digest, fields["WARC-Type"], page("WARC-Refers-To")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives below ``folder``.

    Returns one row per archive: ``archive`` (its path without an ending) and
    ``first_key``.  Of pages with equal payloads, those with the smallest page_id
    are stored whole and the others refer to it; a null payload is an empty one.
    Pages without a page_id refer to others, but are never referred to.  A task
    that is repeated writes files of new names, and only those of the attempt
    that counts are listed.
    """
    columns = pages.select(
        _capture_key("url", "page_id").alias("key"), F.col("page_id").cast("long").alias("page_id"),
        "url", F.coalesce("html", F.lit("")).alias("html"))
    digests = columns.select("key", "page_id", F.sha1(F.col("html").cast("binary")).alias("sha1"))
    # Written out before the join, which can then split a payload that very many pages have.
    shared = stored(
        digests.groupBy("sha1").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1 and first is not null"), "shared-payloads")
    # What a page refers to comes as a row of its own just before the page, so that
    # the pages themselves are moved once only.
    refers = digests.join(shared, "sha1").where("not page_id <=> first").select("key", "first", "sha1").distinct()
    rows = columns.unionByName(refers, allowMissingColumns=True)
    parts = min(MAX_ARCHIVES, int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = rows.repartitionByRange(parts, "key").sortWithinPartitions("key", F.col("first").desc_nulls_last())
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name = f"{folder}/{uuid.uuid4().hex}"
        store, path = fs.FileSystem.from_uri(name)
        first_key, directory, block, at, block_at = None, [], [], 0, 0
        with store.open_output_stream(f"{path}.warc.gz", compression=None) as archive, \
                store.open_output_stream(f"{path}.index.gz", compression=None) as index:

            def close_block() -> None:
                nonlocal block, block_at
                data = gzip.compress(json.dumps(block).encode(), 6, mtime=0)
                index.write(data)
                directory.append((block[0][0], block_at, len(data)))
                block_at += len(data)
                block = []

            # Captures of one key may differ, so each payload has its own reference.
            referred_key, referred = "", {}
            for frame in frames:
                for row in frame.itertuples(index=False):
                    if row.first is not None:
                        if row.key != referred_key:
                            referred_key, referred = row.key, {}
                        referred[row.sha1] = int(row.first)
                        continue
                    refers_to = None
                    if row.key == referred_key:
                        refers_to = referred.get(hashlib.sha1(row.html.encode()).hexdigest())
                    record = _record(None if row.page_id is None else int(row.page_id), row.url, row.html, refers_to)
                    archive.write(record)
                    first_key = row.key if first_key is None else first_key
                    block.append((row.key, at, len(record)))
                    at += len(record)
                    if len(block) == BLOCK_CAPTURES:
                        close_block()
            if block:
                close_block()
        with store.open_output_stream(f"{path}.directory.json", compression=None) as out:
            out.write(json.dumps(directory).encode())
        if directory:
            yield pd.DataFrame({"archive": [name], "first_key": [first_key]})

    # Ids go as text: a column with nulls would otherwise become floating-point.
    texts = ordered.select("key", F.col("page_id").cast("string"), "url", "html", F.col("first").cast("string"), "sha1")
    return stored(texts.mapInPandas(write, "archive string, first_key string"), "archives")


class ArchiveReader:
    """Finds captures in the archives of one folder, given their first keys in order."""

    def __init__(self, archives: list[tuple[str, str]]):
        self.archives = archives
        self.first_keys = [first for first, _ in archives]
        self.opened: tuple[str, tuple] = ("", ())
        self.block: tuple[tuple, list] = ((), [])

    def _open(self, name: str) -> tuple:
        if self.opened[0] != name:
            store, path = fs.FileSystem.from_uri(name)
            with store.open_input_file(f"{path}.directory.json") as file:
                directory = json.loads(file.read())
            self.opened = (name, (
                directory, [entry[0] for entry in directory],
                store.open_input_file(f"{path}.index.gz"), store.open_input_file(f"{path}.warc.gz")))
        return self.opened[1]

    def find(self, key: str) -> Iterator[bytes]:
        """The records of all captures with ``key``."""
        start = max(bisect_left(self.first_keys, key) - 1, 0)
        for _, name in self.archives[start:bisect_right(self.first_keys, key)]:
            directory, first_keys, index, archive = self._open(name)
            low = max(bisect_left(first_keys, key) - 1, 0)
            for _, at, length in directory[low:bisect_right(first_keys, key)]:
                if self.block[0] != (name, at):
                    self.block = (name, at), json.loads(gzip.decompress(_range(index, at, length)))
                captures = self.block[1]
                for own, record_at, record_length in captures[bisect_left(captures, [key]):]:
                    if own != key:
                        break
                    yield _range(archive, record_at, record_length)


def _range(file, at: int, length: int) -> bytes:
    file.seek(at)
    return file.read(length)


def find_captures(spark: SparkSession, archives: DataFrame, pages: DataFrame) -> DataFrame:
    """Look up the captures of ``pages`` (``url``, ``page_id``) in written archives.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and
    ``refers_to`` as the records state them, one row per capture.  A page without a
    capture gives no row; repeated pages are looked up once.
    """
    # One short row per archive, of which there are 10,000 at most.
    known = sorted((row.first_key, row.archive) for row in archives.collect())
    shared = spark.sparkContext.broadcast(known)

    def look_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = ArchiveReader(shared.value)
        for frame in frames:
            found = [_parsed(record) for key in frame["key"] for record in reader.find(key)]
            names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
            yield pd.DataFrame(found, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    keys = pages.select(_capture_key("url", "page_id").alias("key")).distinct()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return keys.repartitionByRange(parts, "key").sortWithinPartitions("key").mapInPandas(
        look_up, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
