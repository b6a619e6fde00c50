"""WARC archives: writing pages, reading records, and putting segmented records together.

Archives are gzip-compressed WARC 1.1 files.  Blocks above a size limit are
written as segments: a first record and ``continuation`` records that name it
as their origin.  The reader groups continuations by origin, orders them by
segment number, checks the total length, and removes the chunked framing of
the HTTP message.

Both directions use Spark's text source.  A record ends with two line breaks
and the next starts with the version line, so those bytes serve as the
separator; the files are streamed record by record and never held whole.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm.joins import join_measured, kept

CRLF = "\r\n"
VERSION = "WARC/1.1"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
CHUNKED_HEAD = f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Transfer-Encoding: chunked{CRLF * 2}"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 SHA-1: every 5 hexadecimal digits make 4 of base 32."""
    digits = F.sha1(data)
    quads = [F.lpad(F.conv(F.substring(digits, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.upper(F.concat(*quads)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def _cut(data: Column, size: int) -> Column:
    """Binary data in pieces of ``size`` bytes; no piece for no data."""
    starts = F.sequence(F.lit(0), F.greatest(F.octet_length(data) - 1, F.lit(0)), F.lit(size))
    pieces = F.transform(starts, lambda at: data.substr(at + 1, F.lit(size)))
    return F.filter(pieces, lambda piece: F.octet_length(piece) > 0)


def _chunked(payload: Column, chunk_bytes: int) -> Column:
    """Chunked framing.  A chunk also ends inside every version line, so none stands in a block whole."""
    parts = F.split(payload, r"(?<=WARC)(?=/1\.1\r\n)")
    chunks = F.flatten(F.transform(parts, lambda part: _cut(part.cast("binary"), chunk_bytes)))
    framed = F.transform(chunks, lambda c: F.concat(F.lower(F.hex(F.octet_length(c))), F.lit(CRLF), c.cast("string"),
                                                    F.lit(CRLF)))
    return F.concat(F.array_join(framed, ""), F.lit(f"0{CRLF * 2}"))


def _headers(**fields: Column) -> Column:
    """Header lines; fields with a NULL value are left out."""
    lines = [F.coalesce(F.concat(F.lit(name.replace("_", "-") + ": "), value.cast("string"), F.lit(CRLF)), F.lit(""))
             for name, value in fields.items()]
    return F.concat(*lines)


def write_archives(pages: DataFrame, path: str, segment_bytes: int = 16_384, chunk_bytes: int = 4_096,
                   records_per_file: int = 200_000, crawled_at: str = "2026-01-01T00:00:00Z") -> None:
    """Write one record per row of (page_id, url, html) to WARC files in the folder ``path``.

    Of pages with equal payloads the one with the smallest page_id is written
    as a ``response``; the others are ``revisit`` records that refer to it.
    NULL html is an empty payload, and a NULL page_id never is the response
    that others refer to.  Rows that repeat a page are each written.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    digest = base32_sha1(payload.cast("binary"))
    shared = kept(pages.groupBy(digest.alias("digest")).agg(F.min("page_id").alias("first_id"),
                                                           F.count(F.lit(1)).alias("n"))
                  .where("n > 1").drop("n"))
    rows = pages.select("page_id", "url", payload.alias("payload"), digest.alias("digest"))
    rows = join_measured(rows, shared, "digest", "left")
    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))

    def name(page_id: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(":"),
                        F.col("digest"), F.lit(">"))

    revisit_head = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                            F.octet_length("payload").cast("string"), F.lit(CRLF * 2))
    block = F.when(revisit, revisit_head) \
        .otherwise(F.concat(F.lit(CHUNKED_HEAD), _chunked(F.col("payload"), chunk_bytes)))
    rows = rows.select(
        name(F.col("page_id")).alias("id"), F.translate("url", CRLF, "").alias("url"), "digest",
        revisit.alias("revisit"), F.when(revisit, name(F.col("first_id"))).alias("refers_to"),
        block.cast("binary").alias("block"))
    rows = rows.select("id", "url", "digest", "revisit", "refers_to", F.octet_length("block").alias("total"),
                       F.posexplode(_cut(F.col("block"), segment_bytes)).alias("at", "segment"))
    first, split = F.col("at") == 0, F.col("total") > segment_bytes
    last = (F.col("at") + 1) * segment_bytes >= F.col("total")
    head = _headers(
        WARC_Type=F.when(~first, "continuation").when(F.col("revisit"), "revisit").otherwise("response"),
        WARC_Record_ID=F.when(first, F.col("id")).otherwise(F.concat(F.lit("<urn:segment:"), F.col("at") + 1, F.lit(":"),
                                                                     F.substring_index("id", "<urn:", -1))),
        WARC_Date=F.lit(crawled_at),
        WARC_Target_URI=F.col("url"),
        Content_Type=F.lit("application/http; msgtype=response"),
        WARC_Payload_Digest=F.when(first, F.concat(F.lit("sha1:"), F.col("digest"))),
        WARC_Refers_To=F.when(first, F.col("refers_to")),
        WARC_Profile=F.when(first & F.col("revisit"), PROFILE),
        WARC_Segment_Number=F.when(split, F.col("at") + 1),
        WARC_Segment_Origin_ID=F.when(~first, F.col("id")),
        WARC_Segment_Total_Length=F.when(split & last, F.col("total")),
        Content_Length=F.octet_length("segment"))
    record = F.concat(F.lit(VERSION + CRLF), head, F.lit(CRLF), F.col("segment").cast("string"))
    rows.select(record.alias("value")).write.option("lineSep", CRLF * 2).option("compression", "gzip") \
        .option("maxRecordsPerFile", records_per_file).text(path)


def _field(name: str) -> Column:
    return F.nullif(F.regexp_extract("head", rf"(?im)^{name}: *([^\r\n]*)", 1), F.lit(""))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``: header fields and the block as binary.

    ``whole`` is false for a record whose block is shorter than its
    Content-Length, as when a file was cut off.
    """
    raw = spark.read.option("lineSep", f"{CRLF * 2}{VERSION}{CRLF}").text(path)
    # Only the first record of a file still has its version line.
    value = F.when(F.col("value").startswith(VERSION + CRLF),
                   F.col("value").cast("binary").substr(F.lit(len(VERSION) + 3), F.lit(2**31 - 1)).cast("string")) \
        .otherwise(F.col("value"))
    rows = raw.select(value.alias("value")).select("value", F.substring_index("value", CRLF * 2, 1).alias("head"))
    length = _field("Content-Length").cast("int")
    return rows.select(
        _field("WARC-Type").alias("type"), _field("WARC-Record-ID").alias("id"),
        _field("WARC-Target-URI").alias("url"), _field("WARC-Payload-Digest").alias("payload_digest"),
        _field("WARC-Refers-To").alias("refers_to"), _field("WARC-Segment-Origin-ID").alias("origin"),
        _field("WARC-Segment-Number").cast("int").alias("segment"),
        _field("WARC-Segment-Total-Length").cast("bigint").alias("total"), length.alias("length"),
        F.col("value").cast("binary").substr(F.octet_length("head") + 5, length).alias("block")) \
        .withColumn("whole", F.octet_length("block") == F.col("length"))


def join_segments(records: DataFrame) -> DataFrame:
    """Put segmented records together; other records pass unchanged.

    Continuations are grouped by the record they continue and ordered by
    segment number.  ``whole`` is false if a segment is missing or the blocks
    do not add up to the stated total length.  A record that was written
    several times comes back as often.
    """
    single = records.where("segment IS NULL").drop("segment", "origin", "total", "length")
    parts = records.where("segment IS NOT NULL").withColumn("of", F.coalesce("origin", "id"))
    # Equal copies of a segment meet as one already within a task.
    joined = parts.groupBy("of").agg(
        F.array_sort(F.collect_set(F.struct("segment", "block", "whole"))).alias("segments"),
        F.max("total").alias("total"), F.count_if(F.col("segment") == 1).alias("copies"),
        *[F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in ("type", "url", "payload_digest", "refers_to")])
    block = F.array_join(F.transform("segments", lambda s: s["block"].cast("string")), "").cast("binary")
    numbered = F.transform("segments", lambda s: s["segment"]) == F.sequence(F.lit(1), F.size("segments"))
    joined = joined.select("type", F.col("of").alias("id"), "url", "payload_digest", "refers_to", block.alias("block"),
                           "total", "copies", (numbered & F.forall("segments", lambda s: s["whole"])).alias("complete"))
    joined = joined.withColumn("whole", F.col("complete") & F.col("total").eqNullSafe(F.octet_length("block")))
    joined = joined.withColumn("copy", F.explode(F.sequence(F.lit(1), F.greatest("copies", F.lit(1)))))
    return single.unionByName(joined.select(single.columns))


def unchunk(body: bytes) -> bytes | None:
    """Payload of a chunked HTTP body; None if its framing is broken."""
    parts, at = [], 0
    while (line := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:line].split(b";")[0], 16)
        except ValueError:
            return None
        if not size:
            return b"".join(parts)
        if body[line + 2 + size:line + 4 + size] != b"\r\n":
            return None
        parts.append(body[line + 2:line + 2 + size])
        at = line + 4 + size
    return None


def http_payload(block: bytes | None) -> bytes | None:
    """Payload of an HTTP message, without chunked framing if its headers name that."""
    if block is None:
        return None
    head, _, body = block.partition(b"\r\n\r\n")
    return unchunk(body) if b"transfer-encoding: chunked" in head.lower() else body


def _http_payloads(blocks: pd.Series) -> pd.Series:
    return blocks.map(http_payload)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, url, payload, payload_bytes, payload_digest, record_type, refers_to, whole) from the archives.

    ``payload`` is NULL for revisits, whose size and digest are those that
    their headers give for the full payload.
    """
    records = join_segments(read_records(spark, path)).where("type IN ('response', 'revisit')")
    revisit = F.col("type") == "revisit"
    stated = F.regexp_extract(F.col("block").cast("string"), r"(?i)Content-Length: *(\d+)", 1)

    def page(name: str) -> Column:
        return F.nullif(F.regexp_extract(name, r"<urn:page:(-?\d*):", 1), F.lit("")).cast("bigint")

    responses = records.where(~revisit).withColumn("payload", F.pandas_udf(_http_payloads, "binary")("block")) \
        .select("id", "url", "payload", F.octet_length("payload").cast("bigint").alias("payload_bytes"),
                base32_sha1(F.col("payload")).alias("payload_digest"), "type", "refers_to", "whole")
    revisits = records.where(revisit) \
        .select("id", "url", F.lit(None).cast("binary").alias("payload"),
                F.nullif(stated, F.lit("")).cast("bigint").alias("payload_bytes"),
                F.substring_index("payload_digest", ":", -1).alias("payload_digest"), "type", "refers_to", "whole")
    return responses.unionByName(revisits).select(
        page("id").alias("page_id"), "url", "payload", "payload_bytes", "payload_digest",
        F.col("type").alias("record_type"), page("refers_to").alias("refers_to"), "whole")
