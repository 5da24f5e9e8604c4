"""WARC archives with an index, and reads of selected records by byte range."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# An archive that has grown beyond this is closed and a new one begun.
_ARCHIVE_BYTES = 1 << 30
# Ranges this close are read together, up to so many bytes at once.
_GAP, _READ = 1 << 16, 8 << 20
# Compressed bytes that a task reads; small inputs use smaller tasks, of at least the second number.
_TASK_BYTES, _LEAST_TASK_BYTES = 64 << 20, 1 << 20


def _open(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and not path.startswith("file://") else path if ":" in path else f"file://{path}")


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member of its own, so that it can be read alone."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}"]
    head += [f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}", f"WARC-Payload-Digest: sha256:{digest}"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, least_revisit: int = 100, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write every page as a WARC record under ``folder`` and return the index, one row per record.

    Index columns: page_id, url, digest (SHA-256 of the payload), path, offset, length.  Of pages with equal
    payloads of at least ``least_revisit`` bytes, the one with the smallest id is a response and the
    others are revisits that refer to it and hold no payload.  NULL html is an empty payload, pages
    without an id are always responses, and repeated rows are records of their own.  The index is
    written beside the archives when all of them are complete; what a lost task had written is in no
    index.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    pages = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    narrow = pages.where((F.octet_length("payload") >= least_revisit) & F.col("page_id").isNotNull()).select("page_id", "digest")
    firsts = narrow.groupBy("digest").agg(F.min("page_id").alias("refers_to"))
    revisits = narrow.distinct().join(firsts, "digest").where("page_id <> refers_to")
    rows = pages.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "payload", "digest", "refers_to")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    names = ["page_id", "url", "digest", "path", "offset", "length"]

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open(folder)
        files.create_dir(root, recursive=True)
        out, offset, path = None, 0, ""
        try:
            for batch in batches:
                index = []
                for i in range(batch.num_rows):
                    page_id, url, body, digest, refers_to = (c[i].as_py() for c in batch.columns)
                    if out is None or offset > _ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                        out, path = files.open_output_stream(f"{root}/{name}", compression=None), f"{folder}/{name}"
                    record = _record(page_id, url, body, digest, refers_to, date)
                    out.write(record)
                    index.append((page_id, url, digest, path, offset, len(record)))
                    offset += len(record)
                if index:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*index), [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()])], names=names)
        finally:
            if out is not None:
                out.close()

    schema = "page_id long, url string, digest string, path string, offset long, length long"
    rows.mapInArrow(write, schema).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def _parsed(record: bytes) -> tuple[str, str, int | None, int, bytes]:
    """Type, payload digest, page referred to, payload length as sent, and the payload held."""
    head, _, block = zlib.decompress(record, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    refers_to = fields.get("WARC-Refers-To")
    sent = int(http.rpartition(b"Content-Length: ")[2])
    return fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha256:"), int(refers_to[10:-1]) if refers_to else None, sent, payload


def read_records(selected: DataFrame) -> DataFrame:
    """The records of selected index rows: page_id, record_type, payload_digest, refers_to, payload_bytes, payload.

    Each stretch of an archive goes to one task.  There, rows are sorted by archive and offset, and ranges that
    touch or nearly do are read at once.
    ``payload_bytes`` is the length of the full payload; a revisit's own payload is empty.
    """
    # The index is small beside what it points to, so the number of tasks follows from the bytes to be read.
    total = selected.agg(F.sum("length")).first()[0] or 0
    tasks = 1 + max(total // _TASK_BYTES, min(total // _LEAST_TASK_BYTES, 200))
    stretch = F.expr(f"offset DIV {_TASK_BYTES}")
    ranges = selected.select("path", "offset", "length", "page_id").repartition(tasks, "path", stretch).sortWithinPartitions("path", "offset")

    def joined(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
        some: list[tuple] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if some:
                    path, first, _, _ = some[0]
                    _, last, size, _ = some[-1]
                    if row[0] != path or row[1] > last + size + _GAP or row[1] + row[2] - first > _READ:
                        yield some
                        some = []
                some.append(row)
        if some:
            yield some

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, opened = None, None
        for some in joined(batches):
            path, first = some[0][:2]
            if path != opened:
                files, name = _open(path)
                source, opened = files.open_input_file(name), path
            source.seek(first)
            read_ = source.read(some[-1][1] + some[-1][2] - first)
            found = [(page_id, *_parsed(read_[at - first : at - first + size])) for _, at, size, page_id in some]
            kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names=["page_id", "record_type", "payload_digest", "refers_to", "payload_bytes", "payload"])

    return ranges.mapInArrow(read, "page_id long, record_type string, payload_digest string, refers_to long, payload_bytes long, payload binary")
