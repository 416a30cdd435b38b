"""Web archives packaged as ZIP files, written and read back record by record.

Pages become WARC records, each compressed on its own, in one stored ZIP member
beside an index of offsets. A reader parses the ZIP's central directory (ZIP64
included), finds the stored members, and reads single records by their byte range
without unpacking anything. Archives hold a bounded amount of payload, and Spark
itself writes and reads the files, so they can lie in any store Spark reaches.
"""

from __future__ import annotations

import hashlib
import io
import json
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.session import new_table_path

# Payload bytes after which an archive is closed; one longer page still makes one archive.
ARCHIVE_BYTES = 16 << 20
# Shorter payloads are always stored in full: a reference would save nothing.
MIN_SHARED_BYTES = 100
RECORDS = "archive/pages.warc.gz"
INDEX = "indexes/index.jsonl"

# Reads ``length`` bytes at ``offset`` of an archive.
ReadRange = Callable[[int, int], bytes]


def warc_record(page_id: int | None, url: str | None, html: str, digest: str, refers_to: int | None) -> bytes:
    """One gzip member with a response record, or a revisit record where ``refers_to`` names the response."""
    payload = html.encode("utf-8", "surrogatepass")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Target-URI": (url or "").replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body)),
    }
    if refers_to is not None:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    gz = zlib.compressobj(1, zlib.DEFLATED, 31)
    return gz.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n") + gz.flush()


def build_archive(records: list[tuple[int | None, bytes]]) -> bytes:
    """A ZIP of the records and their index, without its last byte, a newline that ends the ZIP's comment."""
    index, at = [], 0
    for page_id, data in records:
        index.append(json.dumps({"page": page_id, "offset": at, "length": len(data)}))
        at += len(data)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as z:
        z.writestr(RECORDS, b"".join(data for _, data in records))
        z.writestr(INDEX, "\n".join(index))
        z.comment = b"\n"
    return out.getvalue()[:-1]


def zip_members(read: ReadRange, size: int) -> dict[str, tuple[int, int]]:
    """Offset and length of the data of every stored member, from the central directory."""
    tail_at = max(0, size - 65_557)  # the end record and the longest comment
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP archive: it has no end of central directory")
    count, _, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":  # ZIP64: the end record's fields are elsewhere
        (record_at,) = struct.unpack_from("<Q", tail, end - 12)
        count, length, start = struct.unpack_from("<QQQ", read(record_at, 56), 32)
    else:
        length = struct.unpack_from("<I", tail, end + 12)[0]
    directory, at, found = read(start, length), 0, {}
    for _ in range(count):
        method = struct.unpack_from("<H", directory, at + 10)[0]
        packed, full, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        header = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46 : at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        packed, header = _zip64_fields(extra, packed, full, header)
        if method == 0:
            n_local = struct.unpack("<HH", read(header + 26, 4))
            found[name] = (header + 30 + sum(n_local), packed)
        at += 46 + n_name + n_extra + n_comment
    return found


def _zip64_fields(extra: bytes, packed: int, full: int, header: int) -> tuple[int, int]:
    """Packed size and header offset; those too large for 32 bits are in the ZIP64 extra field, in fixed order."""
    at = 0
    while at + 4 <= len(extra):
        kind, length = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, at + 4))
            full, packed, header = (next(wide) if v == 0xFFFFFFFF else v for v in (full, packed, header))
        at += 4 + length
    return packed, header


def read_records(read: ReadRange, size: int) -> Iterator[tuple[int | None, dict[str, str], bytes]]:
    """Page id, headers (WARC and HTTP) and payload of each record that the index lists."""
    members = zip_members(read, size)
    start, _ = members[RECORDS]
    for line in read(*members[INDEX]).splitlines():
        entry = json.loads(line)
        record = zlib.decompress(read(start + entry["offset"], entry["length"]), 31)
        warc, _, rest = record.partition(b"\r\n\r\n")
        http, _, payload = rest.partition(b"\r\n\r\n")
        lines = [x.split(": ", 1) for x in warc.decode().split("\r\n")[1:]]
        headers = dict(lines) | {f"HTTP-{k}": v for k, v in (x.split(": ", 1) for x in http.decode().split("\r\n")[1:])}
        yield entry["page"], headers, payload[:-4]


def write_archives(pages: DataFrame, path: str, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write ``pages`` (page_id, url, html) as archives under ``path``.

    Of pages with equal html of at least 100 bytes, the one with the smallest
    page_id is stored and the others refer to it. A null html counts as empty; a
    page with a null page_id is stored in full. Other columns are ignored.
    """
    full = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha2("html", 256))
    shared = full.where((F.octet_length("html") >= MIN_SHARED_BYTES) & F.col("page_id").isNotNull())
    first = shared.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    refers_to = F.when(F.col("page_id") > F.col("first"), F.col("first"))
    # Ids travel as text: pandas turns a column of whole numbers with gaps into floating-point numbers.
    ids = F.col("page_id").cast("string"), refers_to.cast("string").alias("refers_to")
    records = full.join(first, "digest", "left").select(ids[0], "url", "html", "digest", ids[1])

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records, held = [], 0
        for frame in frames:
            for page_id, url, html, digest, target in frame.itertuples(index=False):
                page_id, target = (None if x is None else int(x) for x in (page_id, target))
                records.append((page_id, warc_record(page_id, url, html, digest, target)))
                held += len(html)
                if held >= archive_bytes:
                    yield pd.DataFrame({"archive": [build_archive(records)]})
                    records, held = [], 0
        if records:
            yield pd.DataFrame({"archive": [build_archive(records)]})

    # The text writer puts bytes out as they are and adds a newline, which is the archives' last byte.
    archives = records.mapInPandas(pack, "archive binary").select(F.col("archive").cast("string").alias("value"))
    archives.write.option("maxRecordsPerFile", 1).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``.

    Columns: page_id, url, payload_bytes, payload_digest, record_type, refers_to
    and html, which is null for revisits. A response whose bytes do not have the
    recorded digest raises an error.
    """

    def unpack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for content in frame["content"]:
                view = memoryview(content)
                yield pd.DataFrame(
                    [_page_row(*r) for r in read_records(lambda at, n: bytes(view[at : at + n]), len(view))],
                    columns=["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"],
                ).astype({"page_id": "Int64", "refers_to": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInPandas(
        unpack,
        "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, html string",
    )


def _page_row(page_id: int | None, headers: dict[str, str], payload: bytes) -> tuple:
    digest, revisit = headers["WARC-Payload-Digest"].removeprefix("sha256:"), headers["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of page {page_id} does not have its recorded digest")
    target = int(headers["WARC-Refers-To"].removeprefix("<urn:page:").removesuffix(">")) if revisit else None
    html = None if revisit else payload.decode("utf-8", "surrogatepass")
    return page_id, headers["WARC-Target-URI"], int(headers["HTTP-Content-Length"]), digest, headers["WARC-Type"], target, html


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored pages, written to archives and read back from them."""
    path = new_table_path(spark, "web-archives")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    return read_archives(spark, path).drop("url", "html")
