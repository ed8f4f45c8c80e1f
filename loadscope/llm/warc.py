"""Web archives: writing WARC files and reading them back in splits."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadscope.llm.storage import materialize, text_of
from loadscope.session import run_dir, ship_package

MAGIC = b"\x1f\x8b\x08"
#: Bytes of a file that one task reads, and the size at which a file is closed.
SPLIT = 32 << 20
FILE_BYTES = 1 << 30
_READ = 1 << 20
_RECORD = "<urn:page:{}>"

READ_SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)


def _open(path: str):
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(path)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _member(page_id, url, html: str, original, date: str) -> bytes:
    """One record as a gzip member of its own, so that readers can start there."""
    payload = html.encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if original is None else http
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if original is None else 'revisit'}",
        f"WARC-Record-ID: {_RECORD.format('' if page_id is None else page_id)}",
        f"WARC-Date: {date}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{_digest(payload)}",
        f"Content-Length: {len(block)}",
    ]
    if url:
        head.append("WARC-Target-URI: " + "".join(f"%{ord(c):02X}" if c < "!" else c for c in url))
    if original is not None:
        head.append(f"WARC-Refers-To: {_RECORD.format(original)}")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join([*head, "", ""]).encode() + block + b"\r\n\r\n") + packer.flush()


def _writer(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _open(folder)
        out, name, size, done = None, "", 0, []

        def close():
            if out is not None:
                out.close()
                done.append((f"{folder}/{name}", size))

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "original"))):
                if out is None or size >= FILE_BYTES:
                    close()
                    # A repeated attempt writes under another name; only files
                    # that a finished task reports are ever read.
                    name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = fs.open_output_stream(f"{root}/{name}", compression=None)
                member = _member(*row, date)
                out.write(member)
                size += len(member)
        close()
        yield pa.RecordBatch.from_arrays(
            [pa.array([d[0] for d in done], pa.string()), pa.array([d[1] for d in done], pa.int64())],
            ["path", "bytes"],
        )

    return run


def write_warc(
    pages: DataFrame, revisit_from: int = 0, date: str = "2020-01-01T00:00:00Z"
) -> DataFrame:
    """Write one record for each row of ``pages`` (page_id, url, html).

    Of pages with the same payload of at least ``revisit_from`` bytes, the one
    with the largest page_id is stored as a response; the others become
    revisits that name it and store no payload. Shorter payloads are always
    stored.

    Null html is an empty payload. Rows that repeat the largest page_id of
    their payload are all stored. Pages without an id are stored if no page
    with an id has their payload. Other columns are ignored.

    Files go to a new folder under the cluster's shared one. Returns their
    path and bytes.
    """
    spark = pages.sparkSession
    ship_package(spark)
    folder = run_dir(spark, "llm/warc")
    fs = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(fs)
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", text_of("html").alias("html")
    ).withColumn("digest", F.sha1("html"))
    newest = (
        rows.where(F.octet_length("html") >= revisit_from)
        .groupBy("digest").agg(F.max("page_id").alias("newest"), F.count("*").alias("n"))
        .where("n > 1").drop("n")
    )
    records = rows.join(newest, "digest", "left").select(
        "page_id", "url", "html",
        F.when(~F.col("newest").eqNullSafe(F.col("page_id")), F.col("newest")).alias("original"),
    )
    return materialize(records.mapInArrow(_writer(folder, date), "path string, bytes long"), "warc_files")


class _Stream:
    """A file with a buffer that can be asked for bytes at any place."""

    def __init__(self, path: str):
        fs, inner = _open(path)
        self.file = fs.open_input_file(inner)
        self.at, self.data = 0, b""

    def read(self, place: int) -> bytes:
        """Bytes from ``place`` on, enough to show the magic unless the file ends there."""
        if not self.at <= place <= self.at + len(self.data) - len(MAGIC):
            self.file.seek(place)
            self.at, self.data = place, self.file.read(_READ)
        return self.data[place - self.at :]


def _decode(stream: _Stream, place: int) -> tuple[bytes, int] | None:
    """The record in the gzip member at ``place`` and where the member ends.

    None if what stands there only looks like a member: its content must
    unpack and begin like a record.
    """
    unpack, out, at = zlib.decompressobj(31), [], place
    begin = b""
    while not unpack.eof:
        data = stream.read(at)
        if not data:
            return None
        try:
            out.append(unpack.decompress(data))
        except zlib.error:
            return None
        if len(begin) < 5:
            begin += out[-1][:5]
            if not b"WARC/".startswith(begin[:5]):
                return None
        at += len(data) - len(unpack.unused_data)
    return b"".join(out), at


def _parse(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    named = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and _digest(payload) != digest:
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    return (
        fields["WARC-Record-ID"], fields["WARC-Type"], fields.get("WARC-Target-URI"),
        fields.get("WARC-Refers-To"), digest, int(named["Content-Length"]), None if revisit else payload,
    )


def _reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in READ_SCHEMA.split(", ")]
    types = [pa.string()] * 5 + [pa.int64(), pa.binary()]

    def pack(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    for batch in batches:
        for path, place, end in zip(*(batch.column(c).to_pylist() for c in ("path", "begin", "end"))):
            stream, rows, held = _Stream(path), [], 0
            while place < end:
                data = stream.read(place)
                if not data:
                    break
                found = data.find(MAGIC)
                if found < 0:
                    # The magic may lie across the border of two reads.
                    place += max(1, len(data) - len(MAGIC) + 1)
                    continue
                place += found
                got = _decode(stream, place) if place < end else None
                if got is None:
                    place += 1
                    continue
                rows.append(_parse(got[0]))
                held += len(got[0])
                place = got[1]
                if held >= 8 << 20:
                    yield pack(rows)
                    rows, held = [], 0
            if rows:
                yield pack(rows)


def read_warc(files: DataFrame, split: int = SPLIT) -> DataFrame:
    """Read the records of ``files`` (path, bytes), ``split`` bytes to a task.

    A task looks for gzip members in its range of bytes, takes one only if it
    unpacks to the head of a record, and owns the records that begin inside
    its range, reading past the end to finish the last one. So each record is
    read once, whatever the ranges, and a lost task is read again by itself.
    Payloads are checked against their digest. The ranges get a task each,
    which Spark must not merge for being small rows.

    Returns the columns of ``READ_SCHEMA``; revisits have no payload but tell
    the digest and size of the one they refer to. No files give no rows.
    """
    ship_package(files.sparkSession)
    tasks = files.agg(F.sum(F.ceil(F.col("bytes") / split))).first()[0] or 1
    ranges = files.select(
        "path", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes"), F.lit(split).cast("long"))).alias("begin")
    ).where("begin < bytes")
    return (
        ranges.select("path", "begin", F.least(F.col("begin") + split, "bytes").alias("end"))
        .repartitionByRange(int(tasks), "path", "begin")
        .mapInArrow(_reader, READ_SCHEMA)
    )


def page_of(record_id):
    """The page_id in a record id, null if the page had none."""
    return F.regexp_extract(record_id, r"<urn:page:(-?\d+)>", 1).try_cast("long")
