"""WARC archives: writing pages as segmented records and putting the segments together again.

A payload travels as an HTTP response in chunked transfer framing. A record
longer than a segment is continued in further records, which name the first as
their origin. Reading collects the segments of each origin, orders them by
number, checks the total length and takes the framing off.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tillsight.llm.common import materialize

CRLF = b"\r\n"
END_OF_RECORD = "\r\n\r\n"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32_DIGITS, BASE32_LETTERS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

RECORD = "record_id string, uri string, type string, refers_to string, digest string, origin string, segment int, total_length long, block binary"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of ``payload`` in upper-case base32: each five hex digits are four of base32."""
    digest = F.sha1(payload)
    fours = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*fours), BASE32_DIGITS, BASE32_LETTERS)


def chunked(payload: bytes, size: int) -> bytes:
    pieces = [payload[i : i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in [*pieces, b""])


def dechunked(body: bytes) -> bytes:
    """The payload in a chunked body; chunk extensions and trailers are left out."""
    at, parts = 0, []
    while size := int(body[at : (line := body.index(CRLF, at))].split(b";")[0], 16):
        parts.append(body[line + 2 : line + 2 + size])
        at = line + 2 + size + 2
    return b"".join(parts)


def record(headers: dict[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in (headers | {"Content-Length": len(block)}).items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block


def records_of(page: tuple, segment_bytes: int, chunk_bytes: int) -> Iterator[bytes]:
    """The records of one page: a revisit, a response, or a response and its continuations."""
    record_id, uri, html, digest, refers_to = page
    about = {"WARC-Record-ID": f"<{record_id}>", "WARC-Date": "1970-01-01T00:00:00Z"}
    target = {"WARC-Target-URI": uri and uri.replace("\r", "%0D").replace("\n", "%0A"), "WARC-Payload-Digest": f"sha1:{digest}"}
    if refers_to is not None:
        yield record({"WARC-Type": "revisit", **about, **target, "WARC-Profile": PROFILE, "WARC-Refers-To": f"<{refers_to}>"}, b"")
        return
    block = HTTP_HEAD + chunked(html.encode(), chunk_bytes)
    starts = range(0, len(block), segment_bytes)
    if len(starts) == 1:
        yield record({"WARC-Type": "response", **about, **target, "Content-Type": "application/http; msgtype=response"}, block)
        return
    for number, start in enumerate(starts, 1):
        segment = {"WARC-Segment-Number": number}
        if number == len(starts):
            segment["WARC-Segment-Total-Length"] = len(block)
        if number == 1:
            headers = {"WARC-Type": "response", **about, **target, "Content-Type": "application/http; msgtype=response"}
        else:
            own = {"WARC-Record-ID": f"<{record_id}:{number}>", "WARC-Segment-Origin-ID": f"<{record_id}>"}
            headers = {"WARC-Type": "continuation", **about, **own}
        yield record(headers | segment, block[start : start + segment_bytes])


def write_archives(
    pages: DataFrame, path: str, least_bytes: int = 0, segment_bytes: int = 32768, chunk_bytes: int = 8192, records_per_archive: int = 20_000
) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) to gzipped archives in the new folder ``path``.

    Of equal payloads of at least ``least_bytes``, that of the smallest page_id
    is a response and the others are revisits of it. A null html is an empty
    payload; a null url has no target. Rows without page_id are responses.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", base32_sha1(F.col("html").cast("binary")))
    large = rows.where(F.octet_length("html") >= least_bytes).select("page_id", "digest")
    firsts = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = materialize(large.join(firsts, "digest").where("page_id > first").select("page_id", "first").distinct(), "revisits")
    name = lambda column: F.concat(F.lit("urn:page:"), column, F.lit(":"), "digest")
    joined = rows.join(revisits, "page_id", "left").select(
        name(F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"), "url", "html", "digest", name(F.col("first").cast("string")).alias("refers_to")
    )

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pages = batch.astype(object).where(batch.notna(), None).itertuples(index=False, name=None)
            yield pd.DataFrame({"record": [r for page in pages for r in records_of(page, segment_bytes, chunk_bytes)]})

    records = joined.mapInPandas(build, "record binary").select(F.col("record").cast("string").alias("value"))
    # The text writer puts bytes out as they are; the end of a record takes the place of a line's end.
    records.write.option("lineSep", END_OF_RECORD).option("compression", "gzip").option("maxRecordsPerFile", records_per_archive).text(path)


def parse_archive(content: bytes) -> Iterator[tuple]:
    """The records of one archive, plain or gzipped as a whole or record by record."""
    data = gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        head = data.index(b"\r\n\r\n", at)
        lines = (line.partition(":") for line in data[at:head].decode("utf-8", "replace").split("\r\n")[1:])
        h = {key.strip().lower(): value.strip() for key, _, value in lines}
        end = head + 4 + int(h["content-length"])
        urn = lambda key: h[key].strip("<>") if key in h else None
        number, total = h.get("warc-segment-number"), h.get("warc-segment-total-length")
        yield (
            urn("warc-record-id"), h.get("warc-target-uri"), h.get("warc-type"), urn("warc-refers-to"), h.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            urn("warc-segment-origin-id"), number and int(number), total and int(total), data[head + 4 : end],
        )
        at = end


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records in the archives under ``path``, segments apart; an archive is parsed within one task."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                found = pd.DataFrame(parse_archive(content), columns=[c.split()[0] for c in RECORD.split(", ")])
                yield found.astype({"segment": "Int32", "total_length": "Int64"})

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(parse, RECORD)


def reassemble(records: DataFrame) -> DataFrame:
    """One row per logical record, with its whole block, or a null block if segments are missing or lengths disagree.

    Only segmented records are shuffled. Repeated segments count once.
    """
    whole = records.where("segment is null").drop("origin", "segment", "total_length")
    parts = records.where("segment is not null").withColumn("record_id", F.coalesce("origin", "record_id"))
    joined = parts.groupBy("record_id").agg(
        F.max("uri").alias("uri"),
        F.max(F.when(F.col("segment") == 1, F.col("type"))).alias("type"),
        F.max("refers_to").alias("refers_to"),
        F.max("digest").alias("digest"),
        F.max("total_length").alias("total_length"),
        F.array_sort(F.collect_set(F.struct("segment", "block"))).alias("segments"),
    )
    # Joining as strings copies the bytes once, whatever they are.
    block = F.array_join(F.transform("segments", lambda s: s["block"].cast("string")), "").cast("binary")
    gapless = F.element_at("segments", -1)["segment"] == F.size("segments")
    joined = joined.withColumn("block", block)
    block = F.when(gapless & (F.octet_length("block") == F.col("total_length")), F.col("block"))
    return whole.unionByName(joined.select("record_id", "uri", "type", "refers_to", "digest", block.alias("block")))


@F.pandas_udf(BinaryType())
def http_payload(blocks: pd.Series) -> pd.Series:
    """The payload of an HTTP response, its framing taken off."""

    def payload(block: bytes | None) -> bytes | None:
        if not block:
            return None
        head, _, body = block.partition(b"\r\n\r\n")
        return dechunked(body) if b"transfer-encoding: chunked" in head.lower() else body

    return blocks.map(payload)


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Every response and revisit in the archives: record_id, uri, type, refers_to, digest, payload (null for revisits)."""
    records = reassemble(read_records(spark, path)).where(F.col("type").isin("response", "revisit"))
    return records.withColumn("payload", http_payload("block")).drop("block")


def page_report(payloads: DataFrame) -> DataFrame:
    """Per page that ``write_archives`` wrote: size and digest of its full payload, and which page holds it."""
    page = lambda column: F.split_part(column, F.lit(":"), F.lit(3)).try_cast("long")
    facts = payloads.select(
        "record_id", "type", "refers_to", F.octet_length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest")
    )
    facts = materialize(facts, "payload-facts")
    held = facts.where("type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("held_bytes"), F.col("payload_digest").alias("held_digest"))
    return facts.join(held.distinct(), "refers_to", "left").select(
        page(F.col("record_id")).alias("page_id"),
        F.coalesce("payload_bytes", "held_bytes").alias("payload_bytes"),
        F.coalesce("payload_digest", "held_digest").alias("payload_digest"),
        F.col("type").alias("record_type"),
        page(F.col("refers_to")).alias("refers_to"),
    )
