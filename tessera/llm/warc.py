"""Write web pages to WARC archives and read them back.

Pages are sorted by ``page_id`` and cut into files by the compressed bytes before each, so the files
do not depend on how Spark splits the work and are nearly full. Each record is compressed by itself,
as readers of ``.warc.gz`` files expect. Of pages with equal payloads only one is stored; the others
refer to it.

Files are written below a temporary name, renamed when all are complete, and listed in a manifest
that is written last. Readers follow the manifest, so they never see an unfinished archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import accumulate
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import new_work_folder

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
#: Tasks that write archives; beyond as many files, a task writes several.
MOST_WRITERS = 20_000
_FIELDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"


def _record(page_id: int, url: str | None, size: int, sha1: bytes, date: str, payload: bytes = b"",
            refers_to: int | None = None) -> bytes:
    """One compressed record, a line of the text writer: the page's ``payload``, or a revisit that
    ``refers_to`` another page. ``size`` and ``sha1`` are those of the page's payload in both cases."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
             f"WARC-Date: {date}"]
    if url:
        lines.append("WARC-Target-URI: " + quote(url, safe="!#$%&'()*+,/:;=?@[]~"))
    lines += [f"WARC-Payload-Digest: sha1:{base64.b32encode(sha1).decode()}",
              "WARC-Block-Digest: sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    member = gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)
    # The text writer ends each line with the zero byte that also ends such a member.
    # From 16 MB on the last byte is not zero, so an empty member follows.
    return (member if member[-1] == 0 else member + _EMPTY_MEMBER)[:-1]


def _numbered_by_bytes(records: DataFrame, max_file_bytes: int, folder: str) -> tuple[DataFrame, int]:
    """``records`` (``page_id``, ``bytes``) with the ``file`` that each belongs to, and the number of files.

    Records of at most a tenth of the limit are laid end to end in the order of ``page_id`` and cut at every nine
    tenths of it, so that the last record of a file still fits. Larger ones get files of their own.
    """
    spark, small = records.sparkSession, F.col("bytes") <= max_file_bytes // 10
    (records.repartitionByRange("page_id").withColumn("stretch", F.spark_partition_id())
     .withColumn("counted", F.when(small, F.col("bytes")).otherwise(0)).write.parquet(folder))
    ranged = spark.read.parquet(folder)
    # One sum per partition reaches the driver.
    sums = sorted(ranged.groupBy("stretch").agg(F.sum("counted"), F.count(F.when(~small, 1))).collect())
    starts = list(accumulate((r[1] for r in sums), initial=0))
    window = max(1, max_file_bytes - max_file_bytes // 10)
    known = spark.createDataFrame([(r[0], start) for r, start in zip(sums, starts, strict=False)], "stretch int, begin long")
    before = F.sum("counted").over(Window.partitionBy("stretch").orderBy("page_id")) - F.col("counted") + F.col("begin")
    number = F.format_string("%08d", F.floor(before / window))
    named = (ranged.join(F.broadcast(known), "stretch").withColumn("number", number)
             .withColumn("file", F.when(small, F.col("number")).otherwise(F.concat(F.lit("large-"), "page_id"))))
    return named.drop("stretch", "begin", "counted", "number", "bytes"), starts[-1] // window + 1 + sum(r[2] for r in sums)


def write_archives(pages: DataFrame, folder: str, max_file_bytes: int = 64_000_000, least_bytes: int = 0,
                   date: str = "1970-01-01T00:00:00Z") -> None:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) in ``folder``, which must not exist yet and
    which every executor must reach.

    The payload is ``html`` in UTF-8, null as empty. Of pages with equal payloads of at least
    ``least_bytes``, that with the largest ``page_id`` is stored and the others are revisits. No file
    exceeds ``max_file_bytes``, unless a single record does. ``page_id`` must be unique. Other
    columns are ignored; an empty table gives an empty manifest and no archives.
    """
    spark, work = pages.sparkSession, new_work_folder(pages.sparkSession, "archive-plan")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))

    def compressed(batch: pa.RecordBatch) -> Iterator[tuple[dict, bytes]]:
        for page in batch.to_pylist():
            payload = page["html"].encode()
            about = {"page_id": page["page_id"], "url": page["url"], "size": len(payload), "sha1": hashlib.sha1(payload).digest()}
            yield about, _record(*about.values(), date, payload)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("size", pa.int64()), ("sha1", pa.binary()), ("bytes", pa.int64())])
        for batch in batches:
            yield pa.RecordBatch.from_pylist([about | {"bytes": len(record) + 1} for about, record in compressed(batch)], schema=schema)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = pa.array([record for _, record in compressed(batch)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), made], names=["page_id", "record"])

    def revisit_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [None if page["refers_to"] is None else _record(
                page["page_id"], page["url"], page["size"], page["sha1"], date, refers_to=page["refers_to"])
                for page in batch.to_pylist()]
            sizes = [size if record is None else len(record) + 1
                     for size, record in zip(batch.column("bytes").to_pylist(), made, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), pa.array(sizes, pa.int64()), pa.array(made, pa.binary())],
                                             names=["page_id", "bytes", "revisit"])

    # Compressing twice, to measure and to write, keeps the records themselves out of the plan of files.
    pages.mapInArrow(measure, "page_id long, url string, size long, sha1 binary, bytes long").write.parquet(f"{work}/measured")
    measured = spark.read.parquet(f"{work}/measured")
    digests = measured.where(F.col("size") >= least_bytes).select("page_id", "sha1")
    stored = digests.groupBy("sha1").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(stored, "sha1").where("page_id <> refers_to").select("page_id", "refers_to")
    sized = measured.join(revisits, "page_id", "left").mapInArrow(revisit_records, "page_id long, bytes long, revisit binary")
    plan, files = _numbered_by_bytes(sized, max_file_bytes, f"{work}/sized")
    (pages.mapInArrow(records, "page_id long, record binary").join(plan, "page_id")
     .select("file", "page_id", F.coalesce("revisit", "record").alias("record"))
     .repartition(min(files, MOST_WRITERS), "file").sortWithinPartitions("file", "page_id")
     .select("file", F.col("record").cast("string").alias("record"))
     .write.partitionBy("file").option("lineSep", "\x00").text(f"{folder}/_unfinished"))
    _commit(spark, folder)


def _commit(spark: SparkSession, folder: str) -> None:
    """Give the finished files their names and list them in the manifest."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    unfinished = hadoop.Path(f"{folder}/_unfinished")
    fs = unfinished.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = []
    for status in fs.globStatus(hadoop.Path(unfinished, "file=*/part-*")) or []:
        name = f"pages-{re.search(r'file=([^/]+)/part-[^/]*$', status.getPath().toString())[1]}.warc.gz"
        if not fs.rename(status.getPath(), hadoop.Path(folder, name)):
            raise OSError(f"cannot rename {status.getPath()} to {name}")
        files.append((name, status.getLen()))
    spark.createDataFrame(sorted(files), "file string, bytes long").coalesce(1).write.parquet(f"{folder}/manifest")


def _members(content: bytes) -> Iterator[bytes]:
    """The parts of a file that were compressed one by one."""
    view, at = memoryview(content), 0
    while at < len(view):
        reader, parts = zlib.decompressobj(wbits=31), []
        while not reader.eof:
            if at >= len(view):
                raise ValueError("the archive ends inside a record")
            piece = view[at:at + 65_536]
            parts.append(reader.decompress(piece))
            at += len(piece) - len(reader.unused_data)
        if data := b"".join(parts):
            yield data


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def _page_of(record_id: str) -> int:
    return int(record_id.removeprefix("<urn:page:").removesuffix(">"))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record that the manifest in ``folder`` covers: ``page_id``, ``payload_bytes`` and
    ``payload_digest`` (bare base32 SHA-1) of the full payload, ``record_type``, ``refers_to`` (the
    page that holds a revisit's payload), ``url`` and ``payload`` (null for a revisit).

    Digests of stored payloads are computed again; a difference from the header raises an error.
    """
    files = [f"{folder}/{r['file']}" for r in spark.read.parquet(f"{folder}/manifest").select("file").toLocalIterator()]
    if not files:
        return spark.createDataFrame([], _FIELDS)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                for record in _members(content.as_py()):
                    head, rest = record.split(b"\r\n\r\n", 1)
                    fields = _fields(head)
                    http, payload = rest[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
                    digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "revisit"
                    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
                    rows.append({
                        "page_id": _page_of(fields["WARC-Record-ID"]), "payload_bytes": int(_fields(http)["Content-Length"]),
                        "payload_digest": digest, "record_type": fields["WARC-Type"],
                        "refers_to": _page_of(fields["WARC-Refers-To"]) if revisit else None,
                        "url": fields.get("WARC-Target-URI"), "payload": None if revisit else payload})
                    held += len(payload)
                    if held > 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.binary())])
    return spark.read.format("binaryFile").load(files).select("content").mapInArrow(parse, _FIELDS)
