"""Web archives (WARC 1.1) compressed with Zstandard and a dictionary per file.

A file starts with a skippable frame that holds the dictionary; each record
follows as a frame of its own, so records can be read one at a time.
"""

from __future__ import annotations

import datetime
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelwords.llm.files import open_new, open_old
from pixelwords.session import new_run_dir
from pixelwords.sources.tables import save_stage

#: Magic number of the frame with the dictionary, and of any Zstandard frame.
DICTIONARY_FRAME = 0x184D2A5D
FRAME = b"\x28\xb5\x2f\xfd"

#: Payloads shorter than this are always stored; bytes after which a task starts a new file.
LEAST_REVISIT = 100
FILE_BYTES = 256_000_000

#: Size of a dictionary, and the records and bytes of each that it is trained on.
DICTIONARY_BYTES, SAMPLES, SAMPLE_BYTES = 32_768, 400, 8_192

HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"

RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "payload binary, problem string"
)


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=200, d=8)
    except zstandard.ZstdError:  # too few or too small samples: the file goes without
        return None


def record(row: dict, date: str) -> bytes:
    """A response record with its payload, or a revisit record that names the response."""
    payload, first = row["payload"], row["refers_to"]
    http = HTTP.format(len(payload)).encode()
    name = "" if row["page_id"] is None else row["page_id"]
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{name}>",
        f"WARC-Date: {date}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha256:{row['digest']}",
        f"X-Payload-Length: {len(payload)}",
    ]
    if row["url"]:
        lines.append(f"WARC-Target-URI: {''.join(c if c > ' ' else f'%{ord(c):02X}' for c in row['url'])}")
    if first is not None:
        lines.append(f"WARC-Refers-To: <urn:page:{first}>")
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    block = http if first is not None else http + payload
    lines.append(f"Content-Length: {len(block)}")
    return "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, date: str | None = None) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives; returns the saved table of files (``path``).

    Of pages with the same payload of at least ``LEAST_REVISIT`` bytes, the one with the
    smallest id is stored and the others refer to it; rows that repeat that id are
    stored too. A null html is an empty payload, a null url leaves the address out,
    and a page without an id is stored unless it can refer to one that has an id.
    """
    folder = new_run_dir(pages.sparkSession, "archives")
    date = date or datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    long = rows.filter(F.octet_length("payload") >= LEAST_REVISIT)
    firsts = long.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    rows = rows.join(firsts.filter("n > 1").drop("n"), "digest", "left")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    rows = rows.select("page_id", "url", "payload", "digest", refers.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, out, size = [], None, 0
        for batch in batches:
            for start in range(0, batch.num_rows, SAMPLES):
                records = [record(r, date) for r in batch.slice(start, SAMPLES).to_pylist()]
                if out is None:
                    path, out = open_new(f"{folder}/files", ".warc.zst")
                    paths.append(path)
                    shared = _dictionary([r[:SAMPLE_BYTES] for r in records])
                    packer = zstandard.ZstdCompressor(level=3, dict_data=shared, write_checksum=True)
                    data = shared.as_bytes() if shared else b""
                    out.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
                for r in records:
                    frame = packer.compress(r)
                    out.write(frame)
                    size += len(frame)
                if size >= FILE_BYTES:
                    out.close()
                    out, size = None, 0
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], ["path"])

    return save_stage(rows.mapInArrow(write, "path string"), f"{folder}/index")


def read_frames(stream, piece: int = 32_768) -> Iterator[bytes]:
    """The records of an archive, one for each frame after the dictionary."""
    head = stream.read(8)
    if len(head) < 8 or struct.unpack("<I", head[:4])[0] != DICTIONARY_FRAME:
        raise ValueError("the file does not start with a dictionary frame")
    size = struct.unpack("<I", head[4:])[0]
    data = stream.read(size)
    if len(data) < size:
        raise ValueError("the dictionary is cut off")
    if data[:4] == FRAME:
        data = zstandard.ZstdDecompressor().decompress(data)
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data) if data else None)
    rest = stream.read(piece)
    while rest:
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if not rest:
                raise ValueError("the last record is cut off")
            parts.append(frame.decompress(rest))
            rest = frame.unused_data if frame.eof else stream.read(piece)
        yield b"".join(parts)
        rest = rest or stream.read(piece)


def _page(name: str) -> int | None:
    return int(name[len("<urn:page:") : -1] or 0) if name.startswith("<urn:page:") and name != "<urn:page:>" else None


def parse_record(data: bytes) -> dict:
    """The fields of a record; ``problem`` says what is wrong with its headers or lengths."""
    found = dict.fromkeys(c.split()[0] for c in RECORDS.split(", "))
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    needed = ["warc-type", "warc-record-id", "warc-date", "content-length"]
    if version not in ("WARC/1.0", "WARC/1.1") or not gap:
        return found | {"problem": "no WARC header"}
    if missing := [n for n in needed if n not in fields]:
        return found | {"problem": f"missing header {missing[0]}"}
    found |= {"page_id": _page(fields["warc-record-id"]), "url": fields.get("warc-target-uri")}
    found |= {"record_type": fields["warc-type"], "refers_to": _page(fields.get("warc-refers-to", ""))}
    if not fields["content-length"].isdigit() or len(rest) != int(fields["content-length"]) + 4:
        return found | {"problem": "Content-Length differs from the block"}
    if rest[-4:] != b"\r\n\r\n":
        return found | {"problem": "the record does not end with two line breaks"}
    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:")
    if found["record_type"] == "revisit":
        size = fields.get("x-payload-length", "")
        return found | {"payload_bytes": int(size) if size.isdigit() else None, "payload_digest": digest}
    payload = rest[:-4].partition(b"\r\n\r\n")[2]
    found |= {"payload": payload, "payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest()}
    return found | {"problem": None if digest in ("", found["payload_digest"]) else "the payload has another digest"}


def read_archives(files: DataFrame) -> DataFrame:
    """All records of the archives in ``files`` (``path``), with the columns of ``RECORDS``.

    A record that breaks a rule has a ``problem``; a file that can't be read further
    ends with a row that has nothing else.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [
                (name, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[kind])
                for name, kind in (c.split() for c in RECORDS.split(", "))
            ]
        )
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, size = [], 0
                with open_old(path) as stream:
                    try:
                        for data in read_frames(stream):
                            rows.append(parse_record(data))
                            size += len(data)
                            if size > 8_000_000:
                                yield pa.RecordBatch.from_pylist(rows, schema)
                                rows, size = [], 0
                    except (ValueError, zstandard.ZstdError) as error:
                        rows.append({"problem": str(error)})
                yield pa.RecordBatch.from_pylist(rows, schema)

    # A given number of partitions stays as it is: the table is tiny, but the files it names are not.
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("path").repartition(tasks, "path").mapInArrow(read, RECORDS)
