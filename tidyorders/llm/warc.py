"""Write pages as WARC archives and read them back.

The writer is deterministic: pages are range-sorted by id, and the borders of ranges and
files, headers, digests and record ids all derive from the pages alone. Each task
writes its files under temporary names and rolls to the next one when the
compressed size is reached. Only when all tasks are done are the files of the
successful attempts renamed and listed in a manifest, so a reader that follows the
manifest never sees a half-written archive or the leftovers of a lost executor.

Archives live on any storage that pyarrow knows by its URI (local or mounted
folders, HDFS, S3, GCS).
"""

from __future__ import annotations

import gzip
import hashlib
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyorders.llm.store import Steps

NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # RFC 4122: names that are URLs
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
MANIFEST = "manifest.json"


def _storage(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(NAMESPACE, f'{page_id}/{digest}')}>"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, size: int, refers_to: int | None, date: str) -> bytes:
    """One WARC record, compressed as a gzip member of its own."""
    uri = quote(url, safe=":/?#[]@!$&'()*+,;=%-._~") if url else f"urn:page:{page_id}"
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha256:{digest}",
    }
    if refers_to is None:
        body += payload
    else:
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": _record_id(refers_to, digest), "Refers-To-Page": refers_to}
    headers |= {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(body).hexdigest()}",
        "Page-ID": "" if page_id is None else page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return gzip.compress(head.encode() + body + b"\r\n\r\n", 6, mtime=0)


def with_revisits(pages: DataFrame, steps: Steps, least_bytes: int, range_bytes: int) -> DataFrame:
    """The pages dealt into ranges of ids, one partition each, in order.

    ``range`` numbers the ranges. Where they begin follows from ids and sizes alone: a page begins one with a
    probability of its share in ``range_bytes``, drawn by a hash of its id. A page whose payload another one
    keeps comes after a row without payload that names it in ``refers_to``; so payloads move only once.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    full = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.octet_length(payload).cast("long").alias("size"),
        F.sha2(payload, 256).alias("digest"),
        payload.alias("payload"),
    )
    known = steps.save(full.select("page_id", "size", "digest"), "digests")
    # Some ids per range, which is a gigabyte or so of pages.
    begins = known.where("page_id is not null").where(F.pmod(F.xxhash64("page_id"), F.lit(range_bytes)) < F.col("size"))
    bounds = sorted(row.page_id for row in begins.select("page_id").distinct().collect())
    long_ = known.where(F.col("size") >= least_bytes)
    repeated = long_.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("pages")).where("pages > 1")
    revisits = long_.join(repeated, "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()
    rows = revisits.unionByName(full, allowMissingColumns=True)
    # Pages without an id go anywhere, but always to the same place.
    number = F.coalesce(_range_of(F.col("page_id"), bounds), F.pmod(F.xxhash64("digest"), F.lit(len(bounds) + 1)))
    return (
        rows.select(number.cast("int").alias("range"), "page_id", "url", "size", "digest", "refers_to", "payload")
        .repartitionById(len(bounds) + 1, "range")
        .sortWithinPartitions("range", "page_id", "digest", F.col("refers_to").asc_nulls_last(), "url")
    )


def _range_of(value: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` are at most ``value``, by binary search; null for null."""
    # One literal, however many bounds there are.
    table = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>")
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(len(bounds).bit_length()))))
    further = lambda at, step: F.when((at + step <= len(bounds)) & (F.get(table, at + step - 1) <= value), at + step).otherwise(at)
    return F.when(value.isNotNull(), F.aggregate(steps, F.lit(0), further) if bounds else F.lit(0))


def write_warc(
    pages: DataFrame, folder: str, file_bytes: int = 1 << 30, least_bytes: int = 100, date: str = "1970-01-01T00:00:00Z",
    range_bytes: int = 1 << 30,
) -> None:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) into a new ``folder``.

    Every task writes a range of ids with some ``range_bytes`` of payload. Its files roll once
    they have ``file_bytes`` compressed bytes. Of pages with equal
    payloads of at least ``least_bytes``, the one with the smallest id is stored and
    the others refer to it. A null html is an empty payload; a null url becomes a
    URN of the page id; a page without an id is always stored. ``date`` stands in
    every record, so that equal pages give equal archives. An empty input gives an
    empty manifest.
    """
    storage, root = _storage(folder)
    if storage.get_file_info(root).type != fs.FileType.NotFound:
        raise FileExistsError(folder)
    pending = posixpath.join(root, "_temporary")
    storage.create_dir(pending, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, _ = _storage(folder)
        out, kept = None, None
        for batch in batches:
            for row in zip(*(column for column in batch.columns)):
                number, page_id, url, size, digest, refers_to = (x.as_py() for x in row[:6])
                if refers_to is not None:
                    kept = (page_id, digest, refers_to)
                    continue
                if out is not None and (written >= file_bytes or number != of):
                    out.close()
                    yield pa.record_batch([[of], [place], [name], [written], [records], [first]], schema=schema)
                    out, place = None, place + 1 if number == of else 0
                elif out is None:
                    place = 0
                if out is None:
                    of, name, written, records, first = number, f"{uuid.uuid4().hex}.warc.gz", 0, 0, page_id
                    out = target.open_output_stream(posixpath.join(pending, name), compression=None)
                first_page = kept[2] if kept and kept[:2] == (page_id, digest) else None
                payload = row[6].as_py() if first_page is None else b""
                written += out.write(record(page_id, url, payload, digest, size, first_page, date))
                records += 1
        if out is not None:
            out.close()
            yield pa.record_batch([[of], [place], [name], [written], [records], [first]], schema=schema)

    schema = pa.schema(
        [("range", pa.int32()), ("place", pa.int32()), ("name", pa.string()), ("bytes", pa.int64()), ("records", pa.int64()), ("first_page", pa.int64())]
    )
    ordered = with_revisits(pages, Steps(pages.sparkSession, "warc"), least_bytes, range_bytes)
    # One row per archive file, in the order of their pages.
    files = sorted(ordered.mapInArrow(write, "range int, place int, name string, bytes long, records long, first_page long").collect())
    manifest = []
    for number, row in enumerate(files):
        final = f"pages-{number:06d}.warc.gz"
        storage.move(posixpath.join(pending, row["name"]), posixpath.join(root, final))
        manifest.append({"file": final, "bytes": row["bytes"], "records": row["records"], "first_page": row["first_page"]})
    with storage.open_output_stream(posixpath.join(pending, MANIFEST)) as out:
        out.write(json.dumps(manifest, indent=1).encode())
    storage.move(posixpath.join(pending, MANIFEST), posixpath.join(root, MANIFEST))
    storage.delete_dir(pending)  # holds at most the files of attempts that were lost


def records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a compressed archive, one record in memory at a time."""
    unzip, plain, rest = zlib.decompressobj(31), [], b""
    while True:
        rest = rest or stream.read(1 << 20)
        if not rest:
            if plain:
                raise EOFError("the archive ends within a record")
            return
        plain.append(unzip.decompress(rest))
        rest = b""
        if unzip.eof:
            rest, data = unzip.unused_data, b"".join(plain)
            head, _, block = data.partition(b"\r\n\r\n")
            headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield headers, block[: int(headers["Content-Length"])]
            unzip, plain = zlib.decompressobj(31), []


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive that ``write_warc`` wrote, checked against their digests.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (both of the full payload,
    also for a page that only refers to it), ``record_type``, ``refers_to`` and ``url``.
    """
    storage, root = _storage(folder)
    with storage.open_input_stream(posixpath.join(root, MANIFEST)) as listed:
        names = [entry["file"] for entry in json.loads(listed.read())]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, _ = _storage(folder)
        schema = pa.schema(
            [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
             ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string())]
        )
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows = []
                with source.open_input_stream(posixpath.join(root, name), compression=None) as stream:
                    for headers, block in records(stream):
                        rows.append(_row(headers, block))
                        if len(rows) == 10_000:
                            yield pa.record_batch(list(map(pa.array, zip(*rows), schema.types)), schema=schema)
                            rows = []
                if rows:
                    yield pa.record_batch(list(map(pa.array, zip(*rows), schema.types)), schema=schema)

    files = spark.createDataFrame([(name,) for name in names], "name string").repartition(max(1, len(names)))
    return files.mapInArrow(read, RECORD)


def _row(headers: dict[str, str], block: bytes) -> tuple:
    head, _, payload = block.partition(b"\r\n\r\n")
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    size = int(head.rpartition(b"Content-Length: ")[2])
    kept = headers["WARC-Type"] == "response"
    if kept and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"{headers['WARC-Record-ID']}: the payload doesn't match its digest")
    number = lambda name: int(headers[name]) if headers.get(name) else None
    return number("Page-ID"), size, digest, headers["WARC-Type"], number("Refers-To-Page"), headers["WARC-Target-URI"]
