r"""Store web pages in WARC archives and put their segments together again on reading.

Writing.  Every page becomes an HTTP response with chunked transfer framing.  Responses longer than
``segment_bytes`` are cut: the first segment is the ``response`` record, the others follow as
``continuation`` records that name it as their origin and carry their number; the last one states the
total length.  So no record grows with its page.  Of pages with equal payloads only the one with the
largest id is stored in full; the others are ``revisit`` records that refer to it.

Reading.  The records are found by their stated lengths, grouped by origin, ordered by segment number
and joined; then the total length is checked and the chunked framing removed.  Spark's text reader
streams the files, cut at ``\nWARC/1.``; a payload that holds this string itself is joined again because
its record is still incomplete there.  Files are gzip-compressed, which keeps each in one task.

Nulls and edge cases: a null payload is empty; a null URL is left out; white space in URLs is
percent-encoded; rows with the same id and payload are one record; a row without an id has a record id
made from its payload alone; an empty table gives an archive without records.  Records that cannot be
put together come out with their ``problem`` and without a payload; nothing is skipped silently.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.expressions import limit_batches
from kestrel.session import fresh_dir

START = b"WARC/1."
SEPARATOR = b"\n" + START
END_OF_RECORD = "\r\n\r\n"
SEGMENT_BYTES = 1024
CHUNK_BYTES = 4096
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SALTS = 16

SEGMENT_COLUMNS = (
    "record_id string, record_type string, url string, content_type string, payload_digest string, "
    "refers_to string, origin string, segment int, total_bytes long, block binary, problem string"
)
RECORD_COLUMNS = (
    "record_id string, record_type string, url string, payload binary, payload_digest string, "
    "refers_to string, problem string"
)


def record_id(digest: str, key: str | None) -> str:
    """Identifier of the record that holds the payload with this digest for the row with this key."""
    return f"<urn:record:{digest}>" if key is None else f"<urn:record:{digest}:{quote(key, safe='')}>"


def record_key(identifier: Column) -> Column:
    """The row's key in a :func:`record_id`; null if it had none."""
    key = F.regexp_extract(identifier, r"^<urn:record:[A-Z2-7]+:(.*)>$", 1)
    return F.when(identifier.rlike(r"^<urn:record:[A-Z2-7]+:.*>$"), F.url_decode(key))


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _chunked(payload: bytes) -> bytes:
    parts = [payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in [*parts, b""])


def without_chunks(body: bytes) -> bytes:
    """The body of a message without its chunked transfer framing; ValueError if that is broken."""
    parts, at = [], 0
    while True:
        line_end = body.index(b"\r\n", at)
        size = int(body[at:line_end].split(b";")[0], 16)
        at = line_end + 2
        if size == 0:
            return b"".join(parts)
        if size < 0 or body[at + size : at + size + 2] != b"\r\n":
            raise ValueError("a chunk does not have its stated length")
        parts.append(body[at : at + size])
        at += size + 2


def _record(fields: dict[str, object], block: bytes) -> bytes:
    head = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *head, f"Content-Length: {len(block)}", "", ""]).encode() + block


def page_records(
    key: str | None, url: str | None, payload: bytes, original: str | None, date: str, segment_bytes: int
) -> list[bytes]:
    """The records of one page, without the two line ends that close each.

    ``original`` is the key of the page that holds the same payload in full, or null if this one does.
    """
    digest = payload_digest(payload)
    name = record_id(digest, key)
    about = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": name,
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f-\xa0\s]", lambda c: quote(c[0]), url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    if original is not None:
        return [_record(about | {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": record_id(digest, original)}, head)]
    message = head + _chunked(payload)
    blocks = [message[i : i + segment_bytes] for i in range(0, len(message), segment_bytes)]
    if len(blocks) == 1:
        return [_record(about, message)]
    records = [_record(about | {"WARC-Segment-Number": 1}, blocks[0])]
    for number, block in enumerate(blocks[1:], 2):
        last = number == len(blocks)
        records.append(
            _record(
                {
                    "WARC-Type": "continuation",
                    "WARC-Record-ID": f"{name[:-1]}/{number}>",
                    "WARC-Date": date,
                    "WARC-Segment-Origin-ID": name,
                    "WARC-Segment-Number": number,
                    "WARC-Segment-Total-Length": len(message) if last else None,
                },
                block,
            )
        )
    return records


def spread_join(rows: DataFrame, shared: DataFrame, key: str, by: str) -> DataFrame:
    """Left join on ``key`` that deals the rows of one key to several tasks by the column ``by``.

    ``shared`` has one row per key.  It is repeated for every salt, so no key's rows meet in one task.
    """
    salt = F.coalesce(F.pmod(F.xxhash64(by), F.lit(SALTS)), F.lit(0)).cast("int")
    repeated = shared.withColumn("_salt", F.explode(F.array(*[F.lit(i) for i in range(SALTS)])))
    return rows.withColumn("_salt", salt).join(repeated, [key, "_salt"], "left").drop("_salt")


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    segment_bytes: int = SEGMENT_BYTES,
) -> None:
    """Write every row of ``pages`` as records of gzip-compressed archives in the new folder ``path``."""
    spark = pages.sparkSession
    limit_batches(spark)
    rows = pages.select(
        F.col(id_col).alias("id"),
        F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("sha1", F.sha1("payload"))
    # Written first, so the planner knows how large it is when it plans the join with the payloads.
    folder = fresh_dir(spark, "repeated-payloads")
    copies = rows.groupBy("sha1").agg(F.max("id").alias("original"), F.count(F.lit(1)).alias("n"))
    copies.filter("n > 1").select("sha1", "original").write.parquet(folder)

    @F.udf(T.ArrayType(T.BinaryType()), useArrow=True)
    def records(key, url, payload, original, date):
        return page_records(key, url, payload, original, date, segment_bytes)

    date = F.date_format(F.to_utc_timestamp(F.now(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    original = F.when(~F.col("id").eqNullSafe(F.col("original")), F.col("original")).cast("string")
    stored = spread_join(rows, spark.read.parquet(folder), "sha1", "id").select(
        F.explode(records(F.col("id").cast("string"), "url", "payload", original, date)).alias("record")
    )
    # The cast keeps the bytes as they are, also where a segment ends inside a character.
    text = stored.select(F.col("record").cast("string").alias("value"))
    text.write.option("lineSep", END_OF_RECORD).option("compression", "gzip").text(path)


def _split(record: bytes) -> tuple[dict[str, str], bytes, int | None]:
    """Header fields, what follows them, and the stated length."""
    head, _, rest = record.partition(b"\r\n\r\n")
    lines = [line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:]]
    fields = {name.strip().lower(): value.strip() for name, _, value in lines}
    length = fields.get("content-length", "")
    return fields, rest, int(length) if re.fullmatch(r"[0-9]{1,15}", length) else None


def stored_records(pieces: Iterable[tuple[str, bytes]]) -> Iterator[tuple[dict[str, str], bytes, str | None]]:
    """Fields, block and problem of every record in files that were cut at :data:`SEPARATOR`."""

    def finished():
        fields, rest, length = _split(bytes(held))
        if length is None:
            return fields, rest, "no stated length"
        return fields, rest[:length], "cut short" if len(rest) < length else None

    held, at, missing = bytearray(), None, 0
    for path, piece in pieces:
        if path == at and missing > 0:
            held += SEPARATOR + piece
            missing -= len(SEPARATOR) + len(piece)
            continue
        if held:
            yield finished()
        held, at = bytearray(piece.removeprefix(START)), path
        _, rest, length = _split(piece)
        missing = (length or 0) - len(rest)
    if held:
        yield finished()


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterable[tuple], schema: pa.Schema, size_of: int) -> Iterator[pa.RecordBatch]:
    """Rows in batches of a few megabytes; ``size_of`` is the column with the long values."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 200 + len(row[size_of] or b"")
        if size > 4 << 20:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


SEGMENT_SCHEMA = pa.schema(
    [(name, pa.string()) for name in ("record_id", "record_type", "url", "content_type", "payload_digest", "refers_to")]
    + [("origin", pa.string()), ("segment", pa.int32()), ("total_bytes", pa.int64())]
    + [("block", pa.binary()), ("problem", pa.string())]
)
RECORD_SCHEMA = pa.schema(
    [(name, pa.string()) for name in ("record_id", "record_type", "url")]
    + [("payload", pa.binary())]
    + [(name, pa.string()) for name in ("payload_digest", "refers_to", "problem")]
)


def _find_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def number(fields: dict[str, str], name: str) -> int | None:
        value = fields.get(name, "")
        return int(value) if re.fullmatch("[0-9]{1,9}", value) else None

    def found():
        for fields, block, problem in stored_records(row for batch in batches for row in _rows(batch)):
            name = fields.get("warc-record-id")
            yield (
                name, fields.get("warc-type"), fields.get("warc-target-uri"), fields.get("content-type"),
                fields.get("warc-payload-digest", "").removeprefix("sha1:") or None, fields.get("warc-refers-to"),
                fields.get("warc-segment-origin-id", name), number(fields, "warc-segment-number"),
                number(fields, "warc-segment-total-length"), block, problem,
            )

    return _batches(found(), SEGMENT_SCHEMA, 9)


def joined_segments(segments: list[dict]) -> tuple[bytes | None, str | None]:
    """The payload of one record from its segments in order, or what is wrong with them."""
    if problem := next((s["problem"] for s in segments if s["problem"]), None):
        return None, problem
    message = b"".join(s["block"] for s in segments)
    if len(segments) > 1 or segments[0]["segment"] is not None:
        if [s["segment"] for s in segments] != list(range(1, len(segments) + 1)):
            return None, "a segment is missing"
        if segments[-1]["total_bytes"] != len(message):
            return None, "the segments do not add up to the total length"
    if not (segments[0]["content_type"] or "").startswith("application/http"):
        return message, None
    head, _, body = message.partition(b"\r\n\r\n")
    if segments[0]["record_type"] == "revisit":
        return None, None
    if not re.search(rb"(?im)^transfer-encoding:.*\bchunked\b", head):
        return body, None
    try:
        return without_chunks(body), None
    except ValueError:
        return None, "broken chunked framing"


def _join_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole records from segments sorted by origin and number; repeated segments count once."""

    def whole(segments: list[dict]) -> tuple:
        payload, problem = joined_segments(segments)
        first = segments[0]
        digest = first["payload_digest"] if payload is None else payload_digest(payload)
        if payload is not None and first["payload_digest"] not in (None, digest):
            payload, problem = None, "the payload does not have its stated digest"
        return (
            first["origin"], first["record_type"], first["url"], payload, digest, first["refers_to"], problem,
        )

    def found():
        held: list[dict] = []
        for row in (row for batch in batches for row in _rows(batch)):
            segment = dict(zip(SEGMENT_SCHEMA.names, row))
            if held and segment["origin"] == held[-1]["origin"] and segment["origin"] is not None:
                if segment["segment"] != held[-1]["segment"]:
                    held.append(segment)
                continue
            if held:
                yield whole(held)
            held = [segment]
        if held:
            yield whole(held)

    return _batches(found(), RECORD_SCHEMA, 3)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the gzip-compressed archives in ``path``, with its segments put together.

    Columns: record_id, record_type, url, payload, payload_digest (base32 SHA-1 of the payload; of a
    revisit the stated one), refers_to and problem.  Revisits have no payload of their own.
    """
    limit_batches(spark)
    pieces = spark.read.option("lineSep", SEPARATOR.decode()).text(path)
    segments = pieces.select(F.col("_metadata.file_path"), F.col("value").cast("binary").alias("piece")).mapInArrow(
        _find_segments, SEGMENT_COLUMNS
    )
    return (
        segments.repartition("origin")
        .sortWithinPartitions("origin", "segment", "record_id")
        .mapInArrow(_join_segments, RECORD_COLUMNS)
    )


def record_sizes(records: DataFrame, folder: str) -> DataFrame:
    """What the archives hold, without the payloads: records with ``payload_bytes`` instead.

    Revisits have the size of the payload that they refer to.  The list is kept in the new ``folder``.
    """
    records.withColumn("payload_bytes", F.length("payload").cast("long")).drop("payload").write.parquet(folder)
    found = records.sparkSession.read.parquet(folder)
    revisited = found.filter("record_type = 'revisit'").select(F.col("refers_to").alias("record_id")).distinct()
    sizes = found.join(revisited, "record_id", "left_semi").select(
        F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("original_bytes")
    )
    size = F.coalesce("payload_bytes", "original_bytes")
    return spread_join(found, sizes, "refers_to", "record_id").withColumn("payload_bytes", size).drop("original_bytes")
