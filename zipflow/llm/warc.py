"""Web archives (WARC 1.1) in which equal payloads are stored once.

Payload digests of all pages are grouped, headers only, to find the page that
keeps each repeated payload; the others become revisit records that refer to it.
Spark's text writer puts the records into archive files: the two line breaks
that end a record are its line separator, so files are written in parallel, on
any file system, and committed task by task.

A reader finds records by the line that starts each one.  A payload that holds
such a line itself is written in base64, so it is never mistaken for a record.

Defined results: a null payload is empty; payloads under ``least_bytes`` are
always stored; of pages with equal ids and payloads each is stored; a null id or
address is left out of the headers and read back as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"
START = "WARC/1.1\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def mark_revisits(pages: DataFrame, page_id: str = "page_id", html: str = "html",
                  least_bytes: int = 1000) -> DataFrame:
    """``page_id, url, payload`` with ``digest``, ``size`` and ``refers_to``, which is null for stored payloads."""
    payload = F.coalesce(F.col(html), F.lit(""))
    signed = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col("url"), payload.alias("payload"),
                          F.sha1(payload.cast("binary")).alias("digest"),
                          F.octet_length(payload).cast("long").alias("size"))
    kept = (signed.where(F.col("size") >= least_bytes).groupBy("digest", "size")
            .agg(F.max("page_id").alias("kept"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    other = F.col("kept").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("kept"))
    return signed.join(kept, ["digest", "size"], "left").withColumn("refers_to", F.when(other, F.col("kept"))).drop("kept")


def _header(name: str, value: Column) -> Column:
    return F.when(value.isNull(), "").otherwise(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")))


def records(marked: DataFrame, date: str) -> DataFrame:
    """One archive record per page as text, with headers made afresh."""
    risky = F.col("payload").contains(END + START)
    body = F.when(F.col("refers_to").isNotNull(), "").when(
        risky, F.base64(F.col("payload").cast("binary"))).otherwise(F.col("payload"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    F.when(risky & F.col("refers_to").isNull(), "Content-Transfer-Encoding: base64\r\n").otherwise(""),
                    _header("X-Payload-Length", F.col("size").cast("string")), F.lit("\r\n"))
    urn = F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">"))
    original = F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))
    is_revisit = F.col("refers_to").isNotNull()
    blocked = marked.select("*", http.alias("http"), body.alias("body"))
    return blocked.select(F.concat(
        F.lit(START), _header("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", urn), _header("WARC-Date", F.lit(date)),
        _header("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]+", "%20")),
        _header("WARC-Profile", F.when(is_revisit, REVISIT)), _header("WARC-Refers-To", original),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        _header("Content-Length", (F.octet_length("http") + F.octet_length("body")).cast("string")),
        F.lit("\r\n"), F.col("http"), F.col("body")).alias("value"))


def write_archives(pages: DataFrame, path: str, date: str, least_bytes: int = 1000,
                   records_per_file: int = 50_000) -> None:
    """Write the pages to gzip archive files in a new folder, each payload once."""
    (records(mark_revisits(pages, least_bytes=least_bytes), date).write.option("lineSep", END)
     .option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of archives written here.

    Columns: ``page_id, url, record_type, refers_to, payload_digest,
    payload_bytes`` and ``payload``, which is null for revisits.  The digest of a
    stored payload is computed from what was read.
    """
    parts = (spark.read.option("lineSep", END + START).text(path)
             .select(F.split("value", END, 3).alias("part"))
             .select(F.get("part", F.lit(0)).alias("head"), F.get("part", F.lit(1)).alias("http"),
                     F.get("part", F.lit(2)).alias("body")))

    def field(source: str, name: str, value: str = "([^\r\n]*)") -> Column:
        found = F.regexp_extract(F.col(source), f"(?:^|\n){name}: {value}", 1)
        return F.when(found != "", found)

    size = field("http", "X-Payload-Length").cast("long")
    plain = F.substring(F.col("body").cast("binary"), F.lit(1), size.cast("int")).cast("string")
    coded = F.col("http").contains("Content-Transfer-Encoding: base64")
    body = F.when(coded, F.unbase64(F.rtrim("body")).cast("string")).otherwise(plain)
    read = parts.select(
        field("head", "WARC-Record-ID", "<urn:page:(-?[0-9]+)>").cast("long").alias("page_id"),
        field("head", "WARC-Target-URI").alias("url"), field("head", "WARC-Type").alias("record_type"),
        field("head", "WARC-Refers-To", "<urn:page:(-?[0-9]+)>").cast("long").alias("refers_to"),
        field("head", "WARC-Payload-Digest", "sha1:([0-9a-f]+)").alias("noted"), size.alias("payload_bytes"),
        F.when(field("head", "WARC-Type") == "response", body).alias("payload"))
    digest = F.coalesce(F.sha1(F.col("payload").cast("binary")), F.col("noted"))
    return read.withColumn("payload_digest", digest).drop("noted")
