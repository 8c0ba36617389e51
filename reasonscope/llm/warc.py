"""Web archives without repeated payloads: WARC writing, reading and revisit resolution.

Headers alone are shuffled by payload digest to find, for each payload, the record that keeps it.
Every other record of the payload becomes a revisit record that names the original. Archives are
written by Spark's text writer with the WARC record separator as line end, so they are committed
task by task on any file system Spark can write to.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads below this many bytes are stored in full: a revisit record would not be shorter.
SMALLEST_SHARED = 100
#: Records per archive file. An archive is read back by one task.
RECORDS_PER_FILE = 20_000
RECORD_END = "\r\n\r\n"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

RECORD_SCHEMA = ("record_type string, page_id long, refers_to long, url string, stated_digest string, "
                 "payload binary")


def choose_originals(headers: DataFrame) -> DataFrame:
    """Add ``refers_to`` to rows of (page_id, digest, size): the smallest page id with the same
    payload, or null for that page itself and for payloads below ``SMALLEST_SHARED`` bytes."""
    originals = (headers.filter(F.col("size") >= SMALLEST_SHARED).groupBy("digest")
                 .agg(F.min("page_id").alias("original")))
    own = F.col("page_id").eqNullSafe(F.col("original")) | (F.col("size") < SMALLEST_SHARED)
    return (headers.join(originals, "digest", "left")
            .select("page_id", "digest", F.when(~own, F.col("original")).alias("refers_to")))


def _record(written_at: datetime) -> Column:
    """A whole WARC record, without its closing separator."""
    def uri(page: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">"))

    revisit = F.col("refers_to").isNotNull()
    body = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    fields = [
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", uri("page_id")),
        ("WARC-Date", F.lit(written_at.strftime("%Y-%m-%dT%H:%M:%SZ"))),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        ("WARC-Refers-To", F.when(revisit, uri("refers_to"))),
        ("WARC-Profile", F.when(revisit, IDENTICAL_PAYLOAD)),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", (F.octet_length(body) + len(HTTP_HEAD)).cast("string")),
    ]
    # concat_ws leaves out the fields that are null.
    head = F.concat_ws("\r\n", F.lit("WARC/1.1"), *[F.concat(F.lit(f"{name}: "), value) for name, value in fields])
    return F.concat(F.concat(head, F.lit(RECORD_END + HTTP_HEAD)).cast("binary"), body).cast("string")


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html") -> None:
    """Write every page as one WARC record into gzip archives under ``path``.

    A null payload is empty; a null url is left out of the header. Rows that repeat a page id and
    its payload are all written alike.
    """
    rows = (pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                         F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"))
            .withColumn("digest", F.sha2("payload", 256)))
    chosen = choose_originals(rows.select("page_id", "digest", F.octet_length("payload").alias("size")).distinct())
    chosen = chosen.select(F.col("page_id").alias("of"), F.col("digest").alias("of_digest"), "refers_to")
    (rows.join(chosen, F.col("page_id").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("of_digest")))
     .select(_record(datetime.now(UTC)).alias("value"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _page_id(uri: str) -> int | None:
    digits = uri.removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def _parse(archive: bytes) -> Iterator[tuple]:
    """Records of one archive, by their stated lengths."""
    with gzip.open(io.BytesIO(archive)) as file:
        while version := file.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError(f"not a WARC record: {version[:40]!r}")
            head = {}
            while (line := file.readline().decode()) != "\r\n":
                name, _, value = line.rstrip("\r\n").partition(": ")
                head[name] = value
            block = file.read(int(head["Content-Length"]))
            file.read(len(RECORD_END))
            revisit = head["WARC-Type"] == "revisit"
            yield (head["WARC-Type"], _page_id(head["WARC-Record-ID"]), _page_id(head.get("WARC-Refers-To", "")),
                   head.get("WARC-Target-URI"), head["WARC-Payload-Digest"].removeprefix("sha256:"),
                   None if revisit else block.partition(b"\r\n\r\n")[2])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives under ``path``; a revisit's payload is null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.binary())
        names = ("record_type", "page_id", "refers_to", "url", "stated_digest", "payload")
        for batch in batches:
            for archive in batch.column("content"):
                records = list(_parse(archive.as_py()))
                for i in range(0, len(records), 1000):
                    columns = zip(*records[i : i + 1000], strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, RECORD_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Each record with the size and digest of its full payload, which revisits take from their original.

    Returns (page_id, payload_bytes, payload_digest, record_type, refers_to).
    """
    measured = records.select("page_id", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("size"),
                              F.sha2("payload", 256).alias("digest"))
    originals = (measured.filter("record_type = 'response' and page_id is not null")
                 .select(F.col("page_id").alias("original"), F.col("size").alias("of_size"), F.col("digest").alias("of_digest")))
    # A page id that stands for several payloads is told apart by the digest in the revisit's header.
    revisits = (records.filter("record_type = 'revisit'").select("page_id", "record_type", "refers_to", "stated_digest")
                .join(originals.distinct(), (F.col("refers_to") == F.col("original"))
                      & (F.col("stated_digest") == F.col("of_digest")), "left")
                .select("page_id", F.col("of_size").alias("payload_bytes"), F.col("of_digest").alias("payload_digest"),
                        "record_type", "refers_to"))
    return measured.filter("record_type = 'response'").select(
        "page_id", F.col("size").alias("payload_bytes"), F.col("digest").alias("payload_digest"), "record_type",
        "refers_to").unionByName(revisits)
