"""Write pages as WARC archives and read archives back record by record.

Reading finds every place where the text of a record head occurs, also inside
payloads: a stored page may quote an archive.  Each such candidate names the place
where its successor would begin.  Starting from the head of the file, pointer jumping
(the reach of every candidate doubles each round) keeps the candidates that the chain of
record lengths really visits, so quoted heads are never taken for records.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabweave.llm.storage import stored
from tabweave.session import run_dir, table

LEAST_REVISIT_BYTES = 100
RECORDS_PER_ARCHIVE = 2000
_HEAD = b"WARC/1.1\r\n"
_END = "\r\n\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"
_ID = "urn:page:"
_CANDIDATE = ("archive string, start long, next long, record_id string, url string, record_type string, "
              "refers_to string, payload_bytes long, payload_digest string, payload binary")


def with_revisits(pages: DataFrame, least: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Add payload_digest and refers_to to (page_id, url, html) rows.

    Of equal payloads of at least ``least`` bytes the one with the smallest page_id is
    stored; the others refer to it.  A null html is an empty payload.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha2(html.cast("binary"), 256).alias("payload_digest"))
    firsts = (pages.where(F.octet_length("html") >= least).groupBy("payload_digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    refers = F.when(F.col("first") != F.col("page_id"), F.col("first"))
    return pages.join(firsts, "payload_digest", "left").withColumn("refers_to", refers).drop("first")


def _field(name: str, value: Column) -> Column:
    """One header line, or nothing where the value is null; line breaks in a value become blanks."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]", " "),
                               F.lit("\r\n")), F.lit(""))


def write_archives(pages: DataFrame, path: str, per_archive: int = RECORDS_PER_ARCHIVE) -> None:
    """Write rows of :func:`with_revisits` to gzip-compressed archives in ``path``, one record a page.

    ``per_archive`` bounds the records of a file, and with them the memory that reading
    one file takes.
    """
    revisit = F.col("refers_to").isNotNull()
    block = F.concat(F.lit(_HTTP), F.when(revisit, "").otherwise(F.col("html")))
    urn = lambda c: F.concat(F.lit(f"<{_ID}"), F.col(c).cast("string"), F.lit(">"))
    record = F.concat(
        F.lit(_HEAD.decode()), _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", urn("page_id")), _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _field("WARC-Refers-To", urn("refers_to")),
        _field("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        _field("Payload-Length", F.octet_length("html")),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        _field("Content-Length", F.octet_length(block)), F.lit("\r\n"), block)
    (pages.select(record).write.option("lineSep", _END).option("compression", "gzip")
     .option("maxRecordsPerFile", per_archive).text(path))


def _candidate(data: bytes, at: int) -> tuple | None:
    """Fields of the record that would start at ``at``, or None if no whole record head is there."""
    end = data.find(b"\r\n\r\n", at)
    if end < 0:
        return None
    lines = data[at + len(_HEAD):end].decode("utf-8", "replace").split("\r\n")
    head = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    length = head.get("content-length", "")
    if not re.fullmatch(r"[0-9]{1,15}", length) or end + 4 + int(length) > len(data):
        return None
    block = data[end + 4:end + 4 + int(length)]
    body = block.partition(b"\r\n\r\n")[2] if "application/http" in head.get("content-type", "") else block
    revisit = head.get("warc-type") == "revisit"
    full = head.get("payload-length", "") if revisit else ""
    digest = head.get("warc-payload-digest", "").removeprefix("sha256:") if revisit else hashlib.sha256(body).hexdigest()
    return (at, end + 4 + int(length) + 4, head.get("warc-record-id", "").strip("<>"), head.get("warc-target-uri"),
            head.get("warc-type"), head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None,
            int(full) if full.isdigit() else len(body), digest, body)


def _scan(payload: bool):
    """Function that emits a row for every possible record head of each archive."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
                data = content.as_py()
                data = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
                rows, at = [], data.find(_HEAD)
                while at >= 0:
                    if row := _candidate(data, at):
                        rows.append((path.as_py(), *(row if payload else (*row[:-1], None))))
                    at = data.find(_HEAD, at + 1)
                names = [x.split()[0] for x in _CANDIDATE.split(", ")]
                kinds = [{"long": pa.int64(), "binary": pa.binary()}.get(x.split()[1], pa.string())
                         for x in _CANDIDATE.split(", ")]
                yield pa.record_batch([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names=names)
    return scan


def _visited(candidates: DataFrame) -> DataFrame:
    """(archive, start) of the candidates that the chain from the start of their archive visits."""
    state = stored(candidates.select("archive", "start", "next", (F.col("start") == 0).alias("on")), "warc-chain")
    while state.where("next IS NOT NULL").limit(1).count():
        ahead = state.select("archive", F.col("start").alias("next"), F.col("next").alias("further"))
        hit = state.where("on AND next IS NOT NULL").select("archive", F.col("next").alias("start"), F.lit(True).alias("hit"))
        state = stored(
            state.join(hit.distinct(), ["archive", "start"], "left").join(ahead, ["archive", "next"], "left")
            .select("archive", "start", F.col("further").alias("next"),
                    (F.col("on") | F.coalesce("hit", F.lit(False))).alias("on")), "warc-chain")
    return state.where("on").select("archive", "start")


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of all archives in ``path``, plain or gzip-compressed (each below 2 GB).

    Columns: archive, start, next (byte offsets), record_id, url, record_type, refers_to,
    payload_bytes, payload_digest and, unless switched off, payload.  A file that does not
    begin with a record, and whatever follows a broken record, yields nothing.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    candidates = stored(files.mapInArrow(_scan(payload), _CANDIDATE), "warc-candidates")
    return candidates.join(_visited(candidates), ["archive", "start"], "left_semi")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``pages`` to archives, read them back, and return what each record says of its payload."""
    path = run_dir(spark, "warc-archives")
    write_archives(with_revisits(table(spark, data_dir, "pages")), path)
    page = lambda c: F.regexp_extract(c, f"^{_ID}(-?[0-9]+)$", 1).cast("long")
    return read_archives(spark, path, payload=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))
