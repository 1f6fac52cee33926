"""Web archives: monolithic gzip files rewritten with one member per record, and their offset index.

A crawl often arrives as one gzip stream per file, which can only be read
from its start. The normaliser inflates such a stream once, writes every
record again as a gzip member of its own and notes each member's offset and
length in an index beside the archive. From then on any record is read
without inflating the others, and the index itself is a table.
"""

from __future__ import annotations

import hashlib
import os
import posixpath
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.common import shuffle_partitions
from lakeforge.session import scratch_path

VERSION = "WARC/1.1"
END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 1 << 20
#: Bytes of an archive that one task reads in a row.
STRETCH = 16 << 20

INDEX_SCHEMA = "archive string, offset long, length long, record_id string, record_type string, payload_digest string"


def page_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", min_shared_bytes: int = 1000) -> DataFrame:
    """One WARC record per page, as text in the column ``value`` (without its closing blank lines).

    Of equal payloads of at least ``min_shared_bytes`` the page with the
    largest identifier is a ``response``; the others are ``revisit`` records,
    which carry the HTTP header only and refer to it. Rows that repeat the
    largest identifier and its payload are responses too. A null payload is
    empty; a null identifier is written as an empty one.
    """
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"),
        F.regexp_replace(F.coalesce(F.col(url_col).cast("string"), F.lit("")), r"\s", "%20").alias("url"),
        F.coalesce(F.col(payload_col), F.lit("")).alias("payload"),
    ).withColumns({"bytes": F.octet_length("payload"), "digest": F.sha1("payload")})
    shared = (
        rows.where(F.col("bytes") >= min_shared_bytes)
        .groupBy("digest")
        .agg(F.max("id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1 and original is not null")
        .drop("copies")
    )
    rows = rows.join(shared, "digest", "left")
    revisit = F.col("original").isNotNull() & ~F.col("id").eqNullSafe(F.col("original"))
    http = _lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", F.concat(F.lit("Content-Length: "), F.col("bytes")))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))

    def header(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value)

    def page(number: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(number.cast("string"), F.lit("")), F.lit(">"))

    return rows.withColumn("block", block).select(
        F.concat(
            _lines(
                VERSION,
                header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
                header("WARC-Record-ID", page(F.col("id"))),
                header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
                header("WARC-Target-URI", F.col("url")),
                header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
                F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), page(F.col("original")), F.lit(f"\r\nWARC-Profile: {REVISIT_PROFILE}"))),
                header("Content-Type", F.lit("application/http; msgtype=response")),
                header("Content-Length", F.octet_length("block").cast("string")),
            ),
            F.col("block"),
        ).alias("value")
    )


def _lines(*lines: str | Column | None) -> Column:
    """Header lines, null ones left out, and the blank line that ends them."""
    return F.concat(F.concat_ws("\r\n", *[F.lit(x) if isinstance(x, str) else x for x in lines]), F.lit("\r\n\r\n"))


def write_monolithic(records: DataFrame, folder: str) -> None:
    """Write records as archives that are one gzip stream each, a file per partition."""
    records.write.option("compression", "gzip").option("lineSep", END.decode()).text(folder)


def _store(uri: str):
    """The file system and path of ``uri``: a local path or any store that Arrow reaches."""
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(uri if "://" in uri or not uri.startswith("file:") else uri.replace("file:", "file://", 1))


def read_stream(source) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """(headers, header bytes, block) of every record of a gzip stream, holding one record at a time.

    Reads one member or many. Raises ``ValueError`` on a cut-off record.
    """
    inflate, held = zlib.decompressobj(31), bytearray()

    def more() -> bool:
        nonlocal inflate
        data = inflate.unused_data if inflate.eof else b""
        if inflate.eof:
            inflate = zlib.decompressobj(31)
        data = data or source.read(CHUNK)
        held.extend(inflate.decompress(data))
        return bool(data)

    while True:
        while (stop := held.find(END)) < 0:
            if not more():
                if held.strip():
                    raise ValueError("archive ends inside a record header")
                return
        head = bytes(held[: stop + len(END)])
        headers = parse_headers(head)
        size = int(headers["content-length"])
        while len(held) < len(head) + size + len(END):
            if not more():
                raise ValueError(f"archive ends inside record {headers.get('warc-record-id')}")
        yield headers, head, bytes(held[len(head) : len(head) + size])
        del held[: len(head) + size + len(END)]


def parse_headers(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name; the first line is left out."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines if line)}


def _member(data: bytes, level: int) -> bytes:
    deflate = zlib.compressobj(level, zlib.DEFLATED, 31)
    return deflate.compress(data) + deflate.flush()


def normalise_archives(spark: SparkSession, source: str, target: str, level: int = 6) -> DataFrame:
    """Rewrite every archive in ``source`` with one gzip member per record; returns the index.

    Beside each archive ``NAME.warc.gz`` in ``target`` lies ``NAME.idx``, one
    line per record with the columns of ``INDEX_SCHEMA``. A task writes under
    a name of its own attempt, so a repeated task never touches files that a
    finished one has named. Archives are the unit of work; an empty folder
    gives an empty index.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["path"]):
            store, inner = _store(path)
            out_store, folder = _store(target)
            stem = f"{posixpath.basename(path).split('.')[0]}-{uuid.uuid4().hex[:8]}"
            archive = posixpath.join(folder, f"{stem}.warc.gz")
            out_store.create_dir(folder, recursive=True)
            offset, count = 0, 0
            with store.open_input_stream(inner, compression=None) as source_file:
                with out_store.open_output_stream(archive, compression=None) as out, out_store.open_output_stream(posixpath.join(folder, f"{stem}.idx"), compression=None) as index:
                    for headers, head, block in read_stream(source_file):
                        member = _member(head + block + END, level)
                        out.write(member)
                        fields = (f"{stem}.warc.gz", offset, len(member), *(headers.get(k, "") for k in ("warc-record-id", "warc-type", "warc-payload-digest")))
                        index.write("\t".join(map(str, fields)).encode() + b"\n")
                        offset, count = offset + len(member), count + 1
            yield pd.DataFrame({"index": [f"{stem}.idx"], "records": [count]})

    # The names of finished tasks decide which files count.
    written = [r["index"] for r in files.mapInPandas(rewrite, "index string, records long").collect()]
    if not written:
        return spark.createDataFrame([], INDEX_SCHEMA)
    return spark.read.schema(INDEX_SCHEMA).option("sep", "\t").option("quote", "").csv([posixpath.join(target, name) for name in written])


def read_records(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The pages of all records that ``index`` lists, each inflated from its own member.

    Returns page_id, payload_bytes, payload_digest (SHA-1, of the full payload
    also for revisits), record_type, refers_to, url and payload (null for
    revisits, and throughout unless ``with_payload``).
    """
    parts = shuffle_partitions(index.sparkSession)
    stretches = index.repartition(parts, "archive", F.floor(F.col("offset") / STRETCH)).sortWithinPartitions("archive", "offset")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = _store(folder)
        name, archive = None, None
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                if row.archive != name:
                    if archive:
                        archive.close()
                    name, archive = row.archive, store.open_input_file(posixpath.join(base, row.archive))
                archive.seek(row.offset)
                page = page_of(zlib.decompress(archive.read(row.length), 31))
                rows.append(page if with_payload else (*page[:-1], None))
            yield pd.DataFrame(rows, columns=PAGE_COLUMNS).astype({"page_id": "Int64", "refers_to": "Int64"})
        if archive:
            archive.close()

    return stretches.select("archive", "offset", "length").mapInPandas(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload string"
    )


PAGE_COLUMNS = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "payload"]


def page_of(record: bytes) -> tuple:
    """A record's fields in the order of ``PAGE_COLUMNS``."""
    head, _, rest = record.partition(END)
    headers = parse_headers(head)
    http, _, payload = rest[: int(headers["content-length"])].partition(END)

    def number(field: str) -> int | None:
        digits = headers.get(field, "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    if headers["warc-type"] == "revisit":
        size, digest, text = int(parse_headers(http)["content-length"]), headers["warc-payload-digest"].removeprefix("sha1:"), None
    else:
        size, digest, text = len(payload), hashlib.sha1(payload).hexdigest(), payload.decode("utf-8", "replace")
    return number("warc-record-id"), size, digest, headers["warc-type"], number("warc-refers-to"), headers["warc-target-uri"], text


def archive_pages(pages: DataFrame, folder: str | None = None, with_payload: bool = True) -> DataFrame:
    """Write ``pages`` to monolithic archives, normalise those and read every record back.

    ``folder`` is a new folder that all executors share; by default one in
    the checkpoint folder. An empty table gives an empty result.
    """
    folder = folder or scratch_path(pages.sparkSession, "archives")
    crawl, archives = os.path.join(folder, "crawl"), os.path.join(folder, "records")
    write_monolithic(page_records(pages), crawl)
    return read_records(normalise_archives(pages.sparkSession, crawl, archives), archives, with_payload)
