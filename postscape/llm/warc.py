"""Write pages as WARC archives that store each payload once, and read them back.

Only headers are shuffled to find equal payloads: per SHA-1 digest the page with the
largest id keeps its payload as a response, and every other page becomes a revisit
record that names it. Records get fresh headers. The archives are ordinary part files
that Spark commits, so a lost executor leaves no half-written archive behind.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postscape.functions.distributed import cut_lineage

CRLF = "\r\n"
RECORD_END = CRLF * 2
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_BYTES = 32 << 20
# Most repeated payloads whose digest and original are sent to every task; more are joined by a shuffle.
BROADCAST_ORIGINALS = 100_000
RECORD = ("record_id string, page_id long, url string, record_type string, payload_digest string, "
          "refers_to_record string, stored_bytes long, payload string")


def _record_id(page_id: Column, url: Column, digest: Column, copy: Column) -> Column:
    """A name-based UUID for the given copy of a page row."""
    h = F.sha1(F.to_json(F.struct(page_id.alias("p"), url.alias("u"), digest.alias("d"), copy.alias("c"))))
    parts = [F.substring(h, start, size) for start, size in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), parts[0], F.lit("-"), parts[1], F.lit("-5"), parts[2], F.lit("-8"),
                    parts[3], F.lit("-"), parts[4], F.lit(">"))


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing when the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(CRLF)), F.lit(""))


def _safe(url: Column) -> Column:
    """Keep header lines whole: percent-encode white space that would break them."""
    for char, code in (("\r", "%0D"), ("\n", "%0A"), (" ", "%20")):
        url = F.replace(url, F.lit(char), F.lit(code))
    return url


def resolve_revisits(pages: DataFrame, min_revisit_bytes: int = 1000) -> DataFrame:
    """All records to write: page_id, url, digest, payload_bytes, payload, original and record ids.

    Only headers are grouped by digest. ``original`` (page_id, url) is null for payloads
    that occur once. Of repeated payloads the original's row has the payload, the others
    null. Of rows that are equal in every column, one can be the original.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", F.sha1(F.encode(payload, "UTF-8")).alias("digest"),
                        F.octet_length(payload).cast("long").alias("payload_bytes"), payload.alias("payload"))
    headers = cut_lineage(rows.drop("payload").where(F.col("payload_bytes") >= min_revisit_bytes))
    repeated = cut_lineage(headers.groupBy("digest").agg(F.max(F.struct("page_id", "url")).alias("original"),
                                                         F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    if repeated.count() <= BROADCAST_ORIGINALS:
        repeated = F.broadcast(repeated)
    is_original = F.struct("page_id", "url").eqNullSafe(F.col("original"))
    stored = rows.join(repeated, "digest", "left").where(F.col("original").isNull() | is_original)
    single = stored.where("original IS NULL").withColumn("copy", F.monotonically_increasing_id() + 2)
    originals = stored.where("original IS NOT NULL").dropDuplicates(["digest"]).withColumn("copy", F.lit(1))
    others = (headers.join(repeated, "digest").groupBy("page_id", "url", "digest", "payload_bytes", "original")
              .agg(F.count(F.lit(1)).alias("copies"))
              .withColumn("first", F.when(is_original, 2).otherwise(1)).where("first <= copies")
              .withColumn("copy", F.explode(F.sequence("first", "copies"))).drop("first", "copies"))
    return (single.unionByName(originals).unionByName(others, allowMissingColumns=True)
            .withColumn("record_id", _record_id(F.col("page_id"), F.col("url"), F.col("digest"), F.col("copy")))
            .withColumn("original_id", _record_id(F.col("original.page_id"), F.col("original.url"),
                                                  F.col("digest"), F.lit(1).cast("long"))))


def write_archives(pages: DataFrame, out_dir: str, min_revisit_bytes: int = 1000,
                   file_bytes: int = FILE_BYTES) -> None:
    """Write one WARC record per row of ``pages`` (page_id, url, html) into a new folder.

    Null html is an empty payload. Payloads below ``min_revisit_bytes`` are always stored
    in full. Files hold about ``file_bytes`` of payload. An empty table writes no record.
    Other columns are ignored.
    """
    mean = pages.select(F.avg(F.octet_length("html"))).first()[0] or 1.0
    records = resolve_revisits(pages, min_revisit_bytes)
    revisit = F.col("payload").isNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit(RECORD_END))
    body = F.concat(http, F.coalesce("payload", F.lit("")))
    head = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", F.col("record_id")),
        _field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _field("WARC-Target-URI", _safe(F.col("url"))),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _field("WARC-Refers-To", F.when(revisit, F.col("original_id"))),
        _field("WARC-Refers-To-Target-URI", F.when(revisit, _safe(F.col("original.url")))),
        _field("WARC-Profile", F.when(revisit, F.lit(PROFILE))),
        _field("Page-ID", F.col("page_id").cast("string")),
        _field("Content-Type", F.lit("application/http; msgtype=response")),
        _field("Content-Length", F.octet_length(body).cast("string")), F.lit(CRLF))
    (records.select(F.concat(head, body).alias("value")).write
     .option("lineSep", RECORD_END).option("maxRecordsPerFile", max(1, int(file_bytes / mean)))
     .text(out_dir))


def parse_archive(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, payload) of each record, found by the lengths that headers state."""
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        lines = data[at:body - 4].decode("utf-8").split(CRLF)[1:]
        headers = dict(line.split(": ", 1) for line in lines)
        end = body + int(headers["Content-Length"])
        yield headers, data[data.index(b"\r\n\r\n", body) + 4:end]
        at = end + 4


def _parse_files(with_payload: bool):
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["content"]:
                rows = [(h["WARC-Record-ID"], int(h["Page-ID"]) if "Page-ID" in h else None,
                         h.get("WARC-Target-URI"), h["WARC-Type"],
                         hashlib.sha1(payload).hexdigest() if h["WARC-Type"] == "response"
                         else h["WARC-Payload-Digest"].removeprefix("sha1:"),
                         h.get("WARC-Refers-To"), len(payload), payload.decode("utf-8") if with_payload else None)
                        for h, payload in parse_archive(bytes(data))]
                frame = pd.DataFrame(rows, columns=[f.split()[0] for f in RECORD.split(", ")])
                yield frame.astype({"page_id": "Int64"})
    return parse


def read_archives(spark: SparkSession, archive_dir: str, with_payload: bool = False) -> DataFrame:
    """Read a folder of archives: one row per record, revisits joined to their originals.

    Columns: page_id, url, record_type, payload_digest, payload_bytes and refers_to (the
    page_id of the response a revisit stands for); ``payload`` is null unless asked for. The
    digest of a response is taken from the payload as read.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(archive_dir)
    records = cut_lineage(files.select("content").mapInPandas(_parse_files(with_payload), RECORD))
    referred = records.where(F.col("refers_to_record").isNotNull()).select(
        F.col("refers_to_record").alias("record_id")).distinct()
    originals = (records.where("record_type = 'response'").join(referred, "record_id", "left_semi")
                 .select(F.col("record_id").alias("refers_to_record"), F.col("page_id").alias("refers_to"),
                         F.col("stored_bytes").alias("full_bytes"), F.col("payload").alias("full_payload")))
    return (records.join(originals, "refers_to_record", "left")
            .select("page_id", "url", "record_type", "payload_digest",
                    F.coalesce("full_bytes", "stored_bytes").alias("payload_bytes"), "refers_to",
                    F.coalesce("full_payload", "payload").alias("payload")))
