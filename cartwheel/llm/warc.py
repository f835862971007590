"""Web archives: pages as WARC records, compressed with Zstandard and a shared dictionary.

An archive (``.warc.zst``) begins with a skippable frame that holds a compression
dictionary.  After it comes one frame for each record, so that a reader needs the memory of
one record only and any record can be decoded on its own.  Pages of a site look alike, which
is why a dictionary halves the size of small ones.

A page whose content was archived already becomes a *revisit* record: it names the record
that has the content and holds none itself.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.exact import possibly_repeated
from cartwheel.llm.records import file_system

#: Magic numbers: of the skippable frame that holds the dictionary, and of a compressed one.
DICTIONARY_FRAME, ZSTD_FRAME = 0x184D2A5D, 0xFD2FB528
SKIPPABLE_FRAMES = range(0x184D2A50, 0x184D2A60)
FRAME_HEAD = struct.Struct("<II")
#: An archive's dictionary is learnt from its first pages, up to this many bytes.
SAMPLE_BYTES, DICTIONARY_BYTES = 2_000_000, 65_536
#: Payloads are handed to Spark in batches of about this size; files are read in pieces.
BATCH_BYTES, READ_BYTES = 8_000_000, 131_072

VERSION = b"WARC/1.1"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
RECORD_ID = "<urn:page:{}>"


def _id(key: object) -> str:
    """A record's name; a page without a key gets a random one."""
    return f"<{uuid.uuid4().urn}>" if key is None else RECORD_ID.format(quote(str(key), safe=""))


def _key(record_id: str | None) -> str | None:
    start, end = RECORD_ID.split("{}")
    return unquote(record_id[len(start) : -len(end)]) if record_id and record_id.startswith(start) else None


def to_record(key: object, url: str | None, payload: bytes, digest: str, refers_to: object, date: str) -> bytes:
    """One WARC record; a revisit if it ``refers_to`` the page that has the same payload."""
    http = HTTP_HEAD.format(len(payload)).encode()
    block = http + payload if refers_to is None else http
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _id(key),
        "WARC-Date": date,
        # Control characters and spaces would break the header.
        "WARC-Target-URI": "".join(quote(c) if c <= " " or c == "\x7f" else c for c in url or ""),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        head |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": _id(refers_to)}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return b"".join((VERSION, b"\r\n", lines.encode(), b"\r\n", block, b"\r\n\r\n"))


def _headers(head: bytes) -> dict[str, str]:
    found = {}
    for line in head.decode().split("\r\n"):
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError(f"not a header: {line[:80]!r}")
        found[name.strip().lower()] = value.strip()
    return found


def from_record(record: bytes) -> dict[str, object]:
    """The parts of a WARC record; ``ValueError`` if a header, a length or the digest is wrong."""
    head, blank, rest = record.partition(b"\r\n\r\n")
    version, _, lines = head.partition(b"\r\n")
    if version != VERSION or not blank:
        raise ValueError(f"no {VERSION.decode()} record: {record[:20]!r}")
    warc = _headers(lines)
    for name in ("warc-type", "warc-record-id", "warc-date", "warc-payload-digest", "content-length"):
        if not warc.get(name):
            raise ValueError(f"the record has no {name}")
    length = int(warc["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"the record has {len(rest)} bytes after its header, not {length + 4}")
    http, blank, payload = rest[:length].partition(b"\r\n\r\n")
    size = int(_headers(http.partition(b"\r\n")[2]).get("content-length", -1))
    digest = warc["warc-payload-digest"].removeprefix("sha256:")
    whole = warc["warc-type"] == "response"
    if not blank or len(payload) != (size if whole else 0):
        raise ValueError(f"the payload has {len(payload)} bytes, not {size if whole else 0}")
    if whole and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError("the payload does not match its digest")
    return {
        "key": _key(warc["warc-record-id"]), "url": warc.get("warc-target-uri"), "record_type": warc["warc-type"],
        "refers_to": _key(warc.get("warc-refers-to")), "payload_bytes": size, "payload_digest": digest,
        "payload": payload if whole else None,
    }


def dictionary_frame(samples: list[bytes]) -> tuple[bytes, zstandard.ZstdCompressor]:
    """The leading frame of an archive and the compressor that goes with it; few or short
    samples give no dictionary and no such frame."""
    try:
        learnt = zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        return b"", zstandard.ZstdCompressor(write_checksum=True)
    data = zstandard.ZstdCompressor().compress(learnt.as_bytes())
    return FRAME_HEAD.pack(DICTIONARY_FRAME, len(data)) + data, zstandard.ZstdCompressor(dict_data=learnt, write_checksum=True)


def records_of(stream) -> Iterator[bytes]:
    """The decoded records of an archive, opened as a binary stream, one frame at a time."""
    decoder, buffer = zstandard.ZstdDecompressor(), b""

    def fill(n: int) -> None:
        nonlocal buffer
        while len(buffer) < n:
            more = stream.read(max(READ_BYTES, n - len(buffer)))
            if not more:
                raise ValueError("the archive ends in the middle of a frame")
            buffer += more

    first = True
    while buffer or (buffer := stream.read(READ_BYTES)):
        fill(4)
        magic = int.from_bytes(buffer[:4], "little")
        if magic in SKIPPABLE_FRAMES:
            fill(FRAME_HEAD.size)
            end = FRAME_HEAD.size + FRAME_HEAD.unpack_from(buffer)[1]
            fill(end)
            data, buffer = buffer[FRAME_HEAD.size : end], buffer[end:]
            if first and magic == DICTIONARY_FRAME:
                if int.from_bytes(data[:4], "little") == ZSTD_FRAME:
                    data = zstandard.ZstdDecompressor().decompress(data)
                decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data))
            first = False
            continue
        first, frame, parts = False, decoder.decompressobj(), []
        while not frame.eof:
            fill(1)
            try:
                parts.append(frame.decompress(buffer))
            except zstandard.ZstdError as damage:
                raise ValueError(f"damaged frame: {damage}") from damage
            buffer = frame.unused_data if frame.eof else b""
        yield b"".join(parts)


def write_archives(
    pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html", least_revisit: int = 100
) -> None:
    """Writes every page as one record into archives under ``folder``, which all executors must reach.

    The payload is the page's text in UTF-8, a null one is empty.  Of pages with equal payloads of
    ``least_revisit`` bytes or more, the one with the smallest key holds it and the others revisit it;
    rows that share this smallest key all hold it, and a null key is never the smallest.  A null url
    stays empty.

    Only pages that may have a copy are shuffled.  Each task writes one archive under a name of its
    own; the index names those of the tasks that Spark commits."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    long_enough = F.octet_length("payload") >= least_revisit
    hashes = rows.where(long_enough).select(F.xxhash64("digest").alias("hash"))
    marked = rows.withColumn("repeated", long_enough & possibly_repeated(hashes)(F.xxhash64("digest")))
    # Written, so that its size is known to the join; rows of one very common payload are combined before.
    firsts = marked.where("repeated").groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n"))
    firsts.where("n > 1").select("digest", "first").write.parquet(f"{folder}/firsts")
    firsts = pages.sparkSession.read.parquet(f"{folder}/firsts")
    revisit = F.when(~F.col("key").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to")
    columns = ["key", "url", "payload", "digest"]
    alone = marked.where(~F.col("repeated")).select(*columns, F.lit(None).cast(rows.schema["key"].dataType).alias("refers_to"))
    met = marked.where("repeated").join(firsts, "digest", "left").select(*columns, revisit)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> int:
            nonlocal out, compressor
            if out is None:
                store, path = file_system(folder)
                store.create_dir(path)
                out = store.open_output_stream(f"{path}/{file}")
                lead, compressor = dictionary_frame(waiting)
                out.write(lead)
            for record in waiting:
                out.write(compressor.compress(record))
            return len(waiting)

        file, out, compressor = f"pages-{uuid.uuid4().hex}.warc.zst", None, None
        waiting, size, records = [], 0, 0
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("key", "url", "payload", "digest", "refers_to"))):
                waiting.append(to_record(*row, date))
                size += len(waiting[-1])
                if size >= SAMPLE_BYTES:
                    records += flush()
                    waiting, size = [], 0
        if waiting:
            records += flush()
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([file]), pa.array([records], pa.int64())], ["file", "records"])

    alone.unionByName(met).mapInArrow(write, "file string, records long").write.parquet(f"{folder}/index")


def read_archives(spark: SparkSession, folder: str, key_type: str = "long") -> DataFrame:
    """Every record of the archives under ``folder``: ``key``, ``url``, ``record_type`` (response or
    revisit), ``refers_to`` (the key of the record with the payload), ``payload_bytes``,
    ``payload_digest`` (SHA-256, lowercase hex) and ``payload``, null for revisits.

    Headers, lengths and digests are checked; a damaged archive or a missing record is an error."""
    index = spark.read.parquet(f"{folder}/index")
    fields = {
        "key": pa.string(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.string(),
        "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary(),
    }

    def to_batch(rows: list[dict[str, object]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(rows, pa.schema(list(fields.items())))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = file_system(folder)
        for batch in batches:
            for file, records in zip(batch["file"].to_pylist(), batch["records"].to_pylist()):
                rows, size = [], 0
                with store.open_input_stream(f"{path}/{file}") as stream:
                    for record in records_of(stream):
                        rows.append(from_record(record))
                        size += len(record)
                        records -= 1
                        if size >= BATCH_BYTES:
                            yield to_batch(rows)
                            rows, size = [], 0
                if records:
                    raise ValueError(f"{file} lacks {records} records")
                yield to_batch(rows)

    schema = "key string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"
    files = max(1, index.count())
    found = index.repartition(files, "file").mapInArrow(read, schema)
    return found.withColumns({"key": F.col("key").cast(key_type), "refers_to": F.col("refers_to").cast(key_type)})
