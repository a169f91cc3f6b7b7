"""Web archives (WARC) written and read on the cluster.

Every record is a gzip member of its own, so an archive can be read from the
middle: a task gets a byte range, looks for the gzip magic, and takes a place
for a record only if it unpacks to a WARC header.  It owns the records that
start inside its range and reads the last one to its end.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelstats.llm.common import checkpointed, utf8
from reelstats.session import new_run_dir

MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1.1\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes of an archive that one task reads, and of each read.
SPLIT, CHUNK = 16 << 20, 1 << 20
#: Tasks that the ranges are dealt to, at most.
TASKS = 20_000
LEVEL = 3


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def with_first_copies(pages: DataFrame, least: int = 0) -> DataFrame:
    """``page_id, url, payload, refers_to``: the largest page with an equal payload, null for that page itself.

    Payloads under ``least`` bytes refer to none.  Equal payloads are found by
    digest, so that only digests are grouped.
    """
    rows = pages.select("page_id", "url", utf8("html").alias("payload")).withColumn("_sha", F.sha1("payload"))
    first = (rows.where(F.length("payload") >= least).groupBy("_sha")
             .agg(F.max("page_id").alias("_first"), F.count("*").alias("_copies")).where("_copies > 1"))
    refers = F.when(F.col("_first") != F.col("page_id"), F.col("_first"))
    return rows.join(first, "_sha", "left").select("page_id", "url", "payload", refers.alias("refers_to"))


def record(page: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One response record, or a revisit record without the payload, not yet packed."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = "".join(c for c in url or "" if c.isprintable() and c != " ")
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<urn:page:{'' if page is None else page}>"),
              ("WARC-Date", "1970-01-01T00:00:00Z"),
              ("WARC-Payload-Digest", f"sha1:{digest(payload)}"),
              ("Content-Type", "application/http; msgtype=response")]
    if target:
        fields.append(("WARC-Target-URI", target))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", PROFILE)]
    fields.append(("Content-Length", str(len(block))))
    return VERSION + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``with_first_copies`` rows as archives, one a task; returns ``path, bytes``.

    A task names its file anew at each attempt, and only the files of the
    attempts that succeeded are listed, so a lost executor leaves no record
    out and none twice.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        path = f"{root}/{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        size = 0
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for row in zip(*(batch.column(k).to_pylist() for k in ("page_id", "url", "payload", "refers_to"))):
                    packer = zlib.compressobj(LEVEL, wbits=31)
                    member = packer.compress(record(*row)) + packer.flush()
                    size += out.write(member)
        yield pa.RecordBatch.from_pydict({"path": [path], "bytes": [size]})

    return checkpointed(pages.mapInArrow(run, "path string, bytes long"))


class Members:
    """The gzip members of an archive that start in a byte range."""

    def __init__(self, source, start: int, end: int, size: int):
        self.source, self.start, self.end, self.size = source, start, end, size

    def unpack(self, at: int, most: int | None = None) -> tuple[bytes, int] | None:
        """What the member at this place unpacks to, and where it ends; None if it is no member.

        With ``most``, only its first bytes.
        """
        unpacker, parts = zlib.decompressobj(wbits=31), []
        self.source.seek(at)
        while not unpacker.eof:
            data = self.source.read(CHUNK if most is None else 4096)
            if not data:
                return None
            at += len(data)
            try:
                parts.append(unpacker.decompress(data, most or 0))
            except zlib.error:
                return None
            if most and sum(map(len, parts)) >= most:
                break
        return b"".join(parts), at - len(unpacker.unused_data)

    def first(self) -> int | None:
        """The first place in the range where a record starts."""
        at = self.start
        while at < self.end:
            self.source.seek(at)
            data = self.source.read(min(CHUNK, self.end - at) + len(MAGIC) - 1)
            found = data.find(MAGIC)
            while found >= 0:
                head = self.unpack(at + found, len(VERSION))
                if head and head[0].startswith(VERSION):
                    return at + found
                found = data.find(MAGIC, found + 1)
            at += CHUNK
        return None

    def __iter__(self) -> Iterator[bytes]:
        at = self.first()
        while at is not None and at < self.end:
            found = self.unpack(at)
            if found is None:
                raise ValueError(f"broken archive member at byte {at}")
            yield found[0]
            at = found[1] if found[1] < self.size else None


def parse(found: bytes) -> tuple[int | None, int, str, str, int | None]:
    """Page, payload bytes and digest, record type and the page referred to.

    A response's digest is taken from its payload, a revisit's from its header.
    """
    head, _, rest = found.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    page, other = ((x[10:-1] or None) if (x := fields.get(k)) else None for k in ("WARC-Record-ID", "WARC-Refers-To"))
    kind = fields["WARC-Type"]
    if kind == "revisit":
        size = int(http.rpartition(b"Content-Length: ")[2])
        return page, size, fields["WARC-Payload-Digest"].removeprefix("sha1:"), kind, other
    return page, len(payload), digest(payload), kind, None


def read_archives(files: DataFrame, folder: str, split: int = SPLIT) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of every record in ``path, bytes`` files.

    Files are cut into ranges of ``split`` bytes, each read by its own task.
    """
    ranges = (files.where("bytes > 0")
              .select("path", "bytes", F.explode(F.expr(f"sequence(0L, bytes - 1, {split}L)")).alias("start")))
    names = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, size, start in zip(*(batch.column(k).to_pylist() for k in ("path", "bytes", "start"))):
                with store.open_input_file(path) as source:
                    rows = [parse(x) for x in Members(source, start, min(start + split, size), size)]
                columns = zip(*rows) if rows else [[]] * len(names)
                kinds = (pa.string(), pa.int64(), pa.string(), pa.string(), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    tasks = max(1, min(ranges.count(), TASKS))  # a given number, as rows this small would be merged into one task
    return (ranges.repartition(tasks, "path", "start")
            .mapInArrow(run, "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string"))


def archive(pages: DataFrame, folder: str | None = None, least: int = 0) -> DataFrame:
    """Write every page to web archives and read them back, one row for each record.

    The archives stay in ``folder``, a new one in the shared folder by
    default.  A null ``html`` is an empty payload.  Of equal payloads the page
    with the largest id is the response and the others revisit it; rows that
    repeat that page are responses as well.
    """
    folder = folder or new_run_dir(pages.sparkSession, "warc")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    kind = pages.schema["page_id"].dataType
    found = read_archives(write_archives(with_first_copies(pages, least), folder), folder)
    return found.withColumns({c: F.col(c).cast(kind) for c in ("page_id", "refers_to")})
