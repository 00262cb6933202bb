"""Web archives in which repeated payloads are stored once and revisited.

Headers are shuffled by payload digest to find the first page with each payload.
That page is written as a ``response`` record, later ones as ``revisit`` records that
refer to it. Archives are gzip files of WARC 1.1 records, written and read by Spark,
so they can lie in any store that Spark reaches.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm.tables import drop_listed, prepare_workers, stored

END = "\r\n"
RECORDS_PER_FILE = 2000  # a file is read as a whole


def _record(kind: str, page: Column, url: Column, digest: Column, date: str, extra: list[Column], content_type: str, length: Column, block: list[Column]) -> Column:
    """One record as text; the blank lines after it are the file's line separator."""
    line = lambda name, *value: F.concat(F.lit(f"{name}: "), *value, F.lit(END))
    return F.concat(
        F.lit(f"WARC/1.1{END}"),
        line("WARC-Type", F.lit(kind)),
        line("WARC-Record-ID", F.lit("<urn:page:"), page, F.lit(">")),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", url),
        line("WARC-Payload-Digest", F.lit("sha256:"), digest),
        *extra,
        line("Content-Type", F.lit(content_type)),
        line("Content-Length", length.cast("string")),
        F.lit(END),
        *block,
    )


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 100, date: datetime | None = None) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) under the new folder ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the
    smallest id is the response. A null html is an empty payload and a null url an empty
    header value; line ends in a url are percent-encoded. Rows without an id are written
    as responses with an empty id. Rows that repeat an id and a payload are alike: all are
    responses if the id is the smallest. An id with several payloads has a record for each,
    decided one by one. Other columns are not read. ``date`` is the
    capture time that the headers state, now by default.
    """
    date = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    safe_url = F.regexp_replace(F.regexp_replace(F.coalesce("url", F.lit("")), "\r", "%0D"), "\n", "%0A")
    source = pages.select(F.col("page_id").cast("long").alias("page_id"), safe_url.alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    source = source.withColumn("bytes", F.octet_length("html").cast("long")).withColumn("digest", F.sha2(F.col("html").cast("binary"), 256))
    source = source.withColumn("page_payload", F.concat(F.col("page_id").cast("string"), F.lit(" "), "digest"))
    headers = stored(source.filter(F.col("bytes") >= min_revisit_bytes).select("page_id", "url", "digest", "page_payload"), "page-headers")
    originals = headers.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1").drop("n")
    revisits = stored(headers.join(originals, "digest").filter("page_id > refers_to"), "page-revisits")

    id_text = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), F.col("bytes").cast("string"), F.lit(END + END))
    responses = drop_listed(source, revisits, "page_payload").select(
        _record("response", id_text, F.col("url"), F.col("digest"), date, [], "application/http; msgtype=response", F.octet_length(http) + F.col("bytes"), [http, F.col("html")]).alias("value")
    )
    refers = F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("refers_to").cast("string"), F.lit(f">{END}WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{END}"))
    again = revisits.select(_record("revisit", id_text, F.col("url"), F.col("digest"), date, [refers], "application/http; msgtype=response", F.lit(0), []).alias("value"))
    (
        responses.unionByName(again)
        .write.option("lineSep", END + END)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(path)
    )


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers, by lower-case name, and the block of each record of an unpacked archive."""
    at = 0
    while at < len(data):
        blank = data.index(b"\r\n\r\n", at)
        lines = data[at:blank].decode().split(END)[1:]
        headers = {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}
        start = blank + 4
        at = start + int(headers["content-length"])
        yield headers, data[start:at]
        at += 4


def _page(urn: str | None) -> int | None:
    value = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(value) if value else None


def _parse_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for files in batches:
        for content in files["content"]:
            rows = [
                (
                    _page(h["warc-record-id"]),
                    h["warc-target-uri"],
                    h["warc-type"],
                    _page(h.get("warc-refers-to")),
                    h["warc-payload-digest"].removeprefix("sha256:"),
                    block.partition(b"\r\n\r\n")[2],
                )
                for h, block in parse_records(gzip.decompress(content))
            ]
            frame = pd.DataFrame(rows, columns=["page_id", "url", "record_type", "refers_to", "stated_digest", "payload"])
            yield frame.astype({"page_id": "Int64", "refers_to": "Int64"})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives under ``path``: page_id, url, record_type, refers_to, stated_digest, payload.

    ``stated_digest`` is the payload's SHA-256 as the header gives it. A revisit record has an empty payload; ``resolve_revisits`` looks up its original.
    """
    prepare_workers(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInPandas(_parse_files, "page_id long, url string, record_type string, refers_to long, stated_digest string, payload binary")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Size and digest of each record's full payload; revisits take the size from the response they refer to.

    That response is the one with the page id and the digest that the revisit states. Without it, the size is null.
    """
    digest = F.when(F.col("record_type") == "revisit", F.col("stated_digest")).otherwise(F.sha2("payload", 256))
    facts = stored(
        records.select("page_id", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("payload_bytes"), digest.alias("payload_digest")),
        "archive-records",
    )
    responses = facts.filter("record_type = 'response'")
    revisits = facts.filter("record_type = 'revisit'").drop("payload_bytes")
    same = ["refers_to", "payload_digest"]
    originals = responses.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest").join(revisits.select(same), same, "left_semi").dropDuplicates(same)
    return responses.unionByName(revisits.join(originals, same, "left")).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
