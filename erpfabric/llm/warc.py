"""Writes web pages to WARC archives and reads archives as tables of chunks.

A page is a ``response`` record, or a ``revisit`` that refers to the response with the same
payload. Every record is a gzip member of its own. Payloads go in and out in chunks: reading
gives a row per chunk with the record's id, the chunk's number and the payload's length and
SHA-1 up to there, so that no record has to fit into memory whole.
"""

from __future__ import annotations

import hashlib
import zlib
from base64 import b32decode, b32encode
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpfabric.llm import files
from erpfabric.llm.batches import broadcast_if_small
from erpfabric.session import materialize, run_dir

CHUNK = 1 << 20
ARCHIVE_BYTES = 1 << 28
REVISIT_FROM = 1000
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = (
    "record_id string, uri string, record_type string, refers_to string, chunk int, is_last boolean, "
    "payload_bytes long, payload_digest string, data binary"
)


def plan_records(pages: DataFrame, page_id: str = "page_id", html: str = "html") -> DataFrame:
    """Adds ``payload`` (UTF-8 bytes), its length and SHA-1, and ``response_id``.

    Of pages with equal payloads of ``REVISIT_FROM`` bytes or more, the one with the largest
    id is the response; ``response_id`` names it in the others and is null in all responses.
    Repeated rows of one id are all responses, null html is empty, and pages without an id
    revisit those that have one.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    made = pages.withColumn("payload", payload).withColumns(
        {"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha1("payload")}
    )
    copies = materialize(
        made.where(F.col("payload_bytes") >= REVISIT_FROM)
        .groupBy("payload_digest", "payload_bytes")
        .agg(F.max(page_id).alias("latest"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    latest = F.when(~F.col(page_id).eqNullSafe(F.col("latest")), F.col("latest"))
    joined = made.join(broadcast_if_small(copies), ["payload_digest", "payload_bytes"], "left")
    return joined.withColumn("response_id", latest).drop("latest")


def _head(record: dict, length: int, now: str) -> bytes:
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if record['refers_to'] is not None else 'response'}",
        f"WARC-Record-ID: <urn:page:{record['id']}>",
        f"WARC-Date: {now}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {length}",
        f"WARC-Payload-Digest: sha1:{b32encode(bytes.fromhex(record['digest'])).decode()}",
        f"WARC-Payload-Length: {record['length']}",
    ]
    if record["uri"]:
        lines.append("WARC-Target-URI: " + "".join(record["uri"].split()))
    if record["refers_to"] is not None:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{record['refers_to']}>"]
    return "\r\n".join([*lines, "", ""]).encode()


def write_archives(records: DataFrame, page_id: str = "page_id", url: str = "url") -> DataFrame:
    """Writes planned records to archives in the shared folder; returns their ``file`` names.

    Payloads reach the writer as a row for each ``CHUNK`` bytes, one after the other, so a
    task holds a batch of chunks and never a whole payload. A task starts a new archive after
    ``ARCHIVE_BYTES``.
    """
    folder = run_dir(records.sparkSession, "warc")
    chosen = records.select(
        F.col(page_id).cast("string").alias("id"),
        F.col(url).cast("string").alias("uri"),
        F.col("response_id").cast("string").alias("refers_to"),
        F.col("payload_digest").alias("digest"),
        F.col("payload_bytes").alias("length"),
        F.when(F.col("response_id").isNull(), F.col("payload_bytes")).otherwise(0).alias("stored"),
        "payload",
    )
    last = F.greatest(F.ceil(F.col("stored") / CHUNK) - 1, F.lit(0)).cast("int")
    numbered = chosen.withColumn("last", last).select("*", F.explode(F.sequence(F.lit(0), "last")).alias("chunk"))
    data = F.substring("payload", F.col("chunk") * CHUNK + 1, F.lit(CHUNK))
    chunks = numbered.withColumn("data", F.when(F.col("stored") > 0, data)).drop("payload")

    def write(batches):
        now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        name, out, packer = None, None, None
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    name, out = files.create(folder, ".warc.gz")
                if row["chunk"] == 0:
                    packer = zlib.compressobj(1, wbits=31)
                    out.write(packer.compress(_head(row, len(HTTP) + row["stored"], now) + HTTP))
                out.write(packer.compress(row["data"] or b""))
                if row["chunk"] < row["last"]:
                    continue
                out.write(packer.compress(b"\r\n\r\n") + packer.flush())
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    yield pa.RecordBatch.from_pydict({"file": [name]})
                    out = None
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [name]})

    return materialize(chunks.mapInArrow(write, "file string"))


class _Members:
    """Reads a stream of gzip members as one stream of bytes."""

    def __init__(self, stream):
        self.stream, self.packer, self.packed, self.ready = stream, zlib.decompressobj(31), b"", b""

    def _more(self) -> bool:
        while True:
            if self.packer.eof:
                self.packed, self.packer = self.packer.unused_data, zlib.decompressobj(31)
            self.packed = self.packed or self.stream.read(CHUNK)
            if not self.packed:
                return False
            made = self.packer.decompress(self.packed, CHUNK)
            self.packed = self.packer.unconsumed_tail
            if made:
                self.ready += made
                return True

    def until(self, mark: bytes) -> bytes | None:
        """What comes before ``mark``, which is passed over; None at the end of the stream."""
        while mark not in self.ready:
            if not self._more():
                if self.ready:
                    raise ValueError("the archive ends within a record")
                return None
        found, _, self.ready = self.ready.partition(mark)
        return found

    def take(self, n: int) -> bytes:
        while len(self.ready) < n:
            if not self._more():
                raise ValueError("the archive ends within a record")
        found, self.ready = self.ready[:n], self.ready[n:]
        return found


def _chunks(name: str, with_data: bool):
    with files.read_stream(name) as stream:
        members = _Members(stream)
        while (head := members.until(b"\r\n\r\n")) is not None:
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            left = int(fields["Content-Length"]) - len(members.until(b"\r\n\r\n")) - 4
            revisit, sha, size, number = fields["WARC-Type"] == "revisit", hashlib.sha1(), 0, 0
            stated = b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
            while True:
                data = members.take(min(left, CHUNK))
                left -= len(data)
                size += len(data)
                sha.update(data)
                digest = stated if revisit else sha.hexdigest()
                if not left and (digest != stated or not revisit and size != int(fields["WARC-Payload-Length"])):
                    raise ValueError(f"{name}: the payload of {fields['WARC-Record-ID']} is damaged")
                yield {
                    "record_id": fields["WARC-Record-ID"],
                    "uri": fields.get("WARC-Target-URI"),
                    "record_type": fields["WARC-Type"],
                    "refers_to": fields.get("WARC-Refers-To"),
                    "chunk": number,
                    "is_last": not left,
                    "payload_bytes": int(fields["WARC-Payload-Length"]) if revisit else size,
                    "payload_digest": digest,
                    "data": data if with_data else None,
                }
                number += 1
                if not left:
                    break
            members.take(4)


def read_archives(archives: DataFrame, with_data: bool = True) -> DataFrame:
    """The chunks of all records in the archives that ``file`` names (columns ``CHUNKS``).

    ``payload_bytes`` and ``payload_digest`` cover the payload up to the chunk's end; a
    revisit has one chunk without data and states those of the full payload. A payload that
    doesn't have the digest in its record stops the job. ``with_data=False`` leaves the data
    null, for when only the last chunks' figures are of use.
    """

    def read(batches):
        held, size = [], 0
        for batch in batches:
            for name in batch.column(0).to_pylist():
                for row in _chunks(name, with_data):
                    held.append(row)
                    size += len(row["data"] or b"") + 300
                    if size >= 16 * CHUNK:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, schema)

    texts = ["record_id", "uri", "record_type", "refers_to", "payload_digest"]
    kinds = {**dict.fromkeys(texts, pa.string()), "chunk": pa.int32(), "is_last": pa.bool_(), "payload_bytes": pa.int64(), "data": pa.binary()}
    schema = pa.schema([(f.split()[0], kinds[f.split()[0]]) for f in CHUNKS.split(", ")])
    return archives.select("file").repartition(max(1, archives.count())).mapInArrow(read, CHUNKS)
