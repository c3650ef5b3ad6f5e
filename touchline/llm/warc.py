"""Web archives: WARC files compressed with Zstandard, one frame for each record.

An archive begins with a skippable frame that holds the compression dictionary; each
record is a frame of its own, so a reader can start at any of them. The writer trains the
dictionary on a bounded sample of pages. Of records with the same payload, one is a full
response and the others are revisits that name it and keep the payload's digest and length.

Archives lie in a folder that all executors share; any address that pyarrow's file systems
know will do. A task that is run again writes new files, and only the files of the finished
run are listed, so lost executors leave no record twice. Null payloads are written as empty
ones, null addresses left out. A repeated row becomes a second record of its own.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.batches import text_slices
from touchline.llm.sampling import labelled_sample, stored
from touchline.plans.store import shared_root

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
TRAINING_PAGES = 500
TRAINING_CHARS = 50_000
ARCHIVE_BYTES = 256 << 20  # compressed size from which a task starts another archive
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_FIELDS = "record_type string, record_id string, url string, refers_to string, payload_digest string, payload_bytes long, payload binary, error string"


def train_dictionary(pages: DataFrame, key: str, payload: str) -> bytes:
    """A compression dictionary fitted to a bounded sample of pages; empty if they are too few to learn from."""
    some = pages.where(F.length(payload).between(1, TRAINING_CHARS)).select(key, payload, F.lit(1).alias("all"))
    texts = labelled_sample(some, key, "all", TRAINING_PAGES).select(payload).toArrow().column(0).to_pylist()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sorted(text.encode() for text in texts)).as_bytes()
    except zstandard.ZstdError:
        return b""


def format_record(kind: str, record_id: str, url: str | None, refers_to: str | None, digest: str, payload: bytes) -> bytes:
    """One record: its headers, then the HTTP headers and, unless it is a revisit, the payload."""
    block = _HTTP % len(payload) + (payload if kind == "response" else b"")
    headers = {
        "WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": url and "".join(url.splitlines()), "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "WARC-Profile": _REVISIT_PROFILE if kind == "revisit" else None, "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """A record's fields; `error` says what is wrong with its headers or lengths, if anything."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode(errors="replace").split("\r\n")
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    length = headers.get("content-length", "")
    block = rest[: int(length)] if length.isdecimal() else b""
    http, _, payload = block.partition(b"\r\n\r\n")
    sent = next((line.split(b":")[1].strip() for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")), b"")
    kind = headers.get("warc-type")
    problems = {
        "no WARC version": not version.startswith("WARC/1."),
        "no type or id": not kind or "warc-record-id" not in headers,
        "wrong record length": not length.isdecimal() or rest[int(length) :] != b"\r\n\r\n",
        "wrong payload length": not sent.isdigit() or kind == "response" and int(sent) != len(payload),
    }
    return {
        "record_type": kind, "record_id": headers.get("warc-record-id", "").strip("<>"), "url": headers.get("warc-target-uri"),
        "refers_to": headers["warc-refers-to"].strip("<>") if "warc-refers-to" in headers else None,
        "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:"),
        "payload_bytes": int(sent) if sent.isdigit() else None, "payload": payload if kind == "response" else None,
        "error": next((what for what, wrong in problems.items() if wrong), None),
    }


def _open(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def write_archives(records: DataFrame, folder: str, dictionary: bytes = b"") -> DataFrame:
    """Write records as archives into `folder` and return their paths (`archive`) and numbers of records.

    `records` has `record_id`, `url`, `refers_to` (null for a full response), `payload_digest`
    (base32 SHA-1) and `payload` (text).
    """
    shared = records.sparkSession.sparkContext.broadcast(dictionary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained = zstandard.ZstdCompressionDict(shared.value) if shared.value else None
        compress = zstandard.ZstdCompressor(dict_data=trained, write_checksum=True).compress
        files, path = _open(folder)
        files.create_dir(path, recursive=True)
        out, name, count = None, "", 0
        for batch in text_slices(batches, "payload"):
            for row in batch.to_pylist():
                if out is None:
                    name, count = f"{uuid.uuid4().hex}.warc.zst", 0
                    out = files.open_output_stream(f"{path}/{name}")
                    if shared.value:
                        out.write(struct.pack("<II", DICTIONARY_FRAME, len(shared.value)) + shared.value)
                kind = "revisit" if row["refers_to"] else "response"
                out.write(compress(format_record(kind, row["record_id"], row["url"], row["refers_to"], row["payload_digest"], (row["payload"] or "").encode())))
                count += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.record_batch({"archive": [f"{folder}/{name}"], "n_records": [count]})
        if out is not None:
            out.close()
            yield pa.record_batch({"archive": [f"{folder}/{name}"], "n_records": [count]})

    wanted = records.select("record_id", "url", "refers_to", "payload_digest", "payload")
    return stored(wanted.mapInArrow(run, "archive string, n_records long"), "archives")


def read_archive(stream: object, chunk: int = 1 << 20) -> Iterator[dict]:
    """The records of an archive, read frame by frame; a broken frame ends it with a record that only has an `error`."""
    data = stream.read(8)
    trained = None
    if len(data) == 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_FRAME:
        content = stream.read(struct.unpack("<I", data[4:])[0])
        if content[:4] == zstandard.FRAME_HEADER:  # the dictionary may itself be compressed
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        trained, data = zstandard.ZstdCompressionDict(content), b""
    decompressor = zstandard.ZstdDecompressor(dict_data=trained)
    while data := data or stream.read(chunk):
        frame, parts = decompressor.decompressobj(), []
        try:
            while data and not frame.eof:
                parts.append(frame.decompress(data))
                data = frame.unused_data if frame.eof else stream.read(chunk)
        except zstandard.ZstdError as problem:
            yield {"error": f"broken frame: {problem}"}
            return
        if not frame.eof:
            yield {"error": "broken frame: the archive ends within it"}
            return
        yield parse_record(b"".join(parts))


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the archives named in the column `archive`, with the fields in `RECORD_FIELDS`."""
    names = [field.split()[0] for field in RECORD_FIELDS.split(", ")]
    types = {"payload_bytes": pa.int64(), "payload": pa.binary()}
    schema = pa.schema([(name, types.get(name, pa.string())) for name in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("archive").to_pylist():
                files, name = _open(path)
                with files.open_input_stream(name) as stream:
                    held, size = [], 0
                    for record in read_archive(stream):
                        held.append(record)
                        size += len(record.get("payload") or b"")
                        if size > 8 << 20 or len(held) >= 4096:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
                    yield pa.RecordBatch.from_pylist(held, schema)

    parts = archives.sparkSession.sparkContext.defaultParallelism
    return archives.select("archive").repartition(max(parts, archives.rdd.getNumPartitions())).mapInArrow(run, RECORD_FIELDS)


def base32_sha1(digits: str) -> Column:
    """The column's SHA-1 in base32, from its 40 hex digits."""
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    groups = [F.conv(F.substring(digits, start, 5), 16, 10).cast("long") for start in range(1, 41, 5)]
    letters = [F.substring(F.lit(alphabet), F.shiftright(g, shift).bitwiseAND(F.lit(31)).cast("int") + 1, F.lit(1)) for g in groups for shift in (15, 10, 5, 0)]
    return F.concat(*letters)


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every page into archives, read them back, and list each page's payload and record type.

    Of pages with the same payload, the one with the smallest id is the response; rows that
    repeat that id are responses too. Pages without an id are always responses.
    """
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    pages = pages.withColumn("sha1", F.sha1(F.col("payload").cast("binary")))
    firsts = pages.groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    known = pages.join(stored(firsts, "payloads"), "sha1", "left")
    name = "urn:touchline:page:"
    records = known.select(
        F.concat(F.lit(name), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"), "url",
        F.when(F.col("page_id") > F.col("first"), F.concat(F.lit(name), F.col("first").cast("string"))).alias("refers_to"),
        base32_sha1("sha1").alias("payload_digest"), "payload",
    )
    folder = f"{shared_root(spark)}/corpus/warc-{uuid.uuid4().hex}"
    found = read_archives(write_archives(records, folder, train_dictionary(pages, "page_id", "payload")))
    page_id, refers_to = (F.replace(F.col(c), F.lit(name), F.lit("")).try_cast("long") for c in ("record_id", "refers_to"))
    return found.select(page_id.alias("page_id"), "payload_bytes", "payload_digest", "record_type", refers_to.alias("refers_to"), "error")
