"""Write pages to WARC archives and convert single-stream gzip archives to a splittable format.

A single gzip stream can only be read sequentially, by one task. Normalisation compresses each record as
its own gzip member and writes the offsets to a sidecar index, so tasks can read the file in parallel.
Tasks access files through Arrow, which supports local and mounted directories, HDFS, S3, GCS and Azure.
"""

import gzip
import io
import json
import posixpath
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial
from hashlib import sha256
from itertools import chain, count
from uuid import UUID

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bidwright.llm.frames import repartition_by_key, store
from bidwright.llm.warc_format import (
    RECORD_END,
    new_file,
    open_file,
    extract_payload,
    read_block,
    read_header,
    serialise_record,
)
from bidwright.operators.joins import LookupTable
from bidwright.storage import files

INDEX_SUFFIX = ".index.jsonl"
INDEX_SCHEMA = "file string, offset long, length long, record_type string, record_id string, revisits string, url string"
PAGE_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload binary"
)

# Profile URI that the WARC standard defines for revisits with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BATCH_BYTES = 4 << 20
_READ_SPLIT_BYTES = 4 << 20
_MAX_OPEN_FILES = 16


def write_archives(
    pages: DataFrame,
    folder: str,
    captured: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 100,
    file_bytes: int = 1 << 30,
    level: int = 1,
) -> DataFrame:
    """Write `pages` (`page_id`, `url`, `html`) to single-stream gzip archives and return each file's `path`.

    Each row becomes one record whose payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least
    `min_revisit_bytes` are deduplicated: all rows with the smallest id become responses, and the rest become
    revisit records. Null ids sort last, a null id or url is omitted from the record, and duplicate rows
    produce identical records. Files roll over after `file_bytes` of uncompressed records; empty input
    produces no files. Other columns are ignored.
    """
    folder = _ensure_empty_folder(pages.sparkSession, folder)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    records = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )
    records = records.withColumn(
        "record_id", F.md5(F.to_json(F.struct("page_id", "url", "digest")))
    )
    sort_key = F.struct(
        F.col("page_id").isNull().alias("has_no_id"), "page_id", "record_id"
    )
    by_digest = records.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals = by_digest.agg(
        F.min(sort_key).alias("first"), F.count("*").alias("n")
    ).where("n > 1")
    originals = store(
        originals.selectExpr(
            "digest", "first.page_id AS first_page", "first.record_id AS first_record"
        )
    )
    joined = LookupTable(originals, "digest").join(records, "left")
    revisit_target = F.when(
        ~F.col("page_id").eqNullSafe(F.col("first_page")), F.col("first_record")
    )
    write = partial(
        _write_partition,
        folder=folder,
        captured=captured,
        file_bytes=file_bytes,
        level=level,
    )
    return store(
        joined.select(*records.columns, revisit_target.alias("revisits")).mapInArrow(
            write, "path string"
        )
    )


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the `path` of each file matching a glob pattern."""
    return spark.read.format("binaryFile").load(pattern).select("path")


def normalise_archives(archives: DataFrame, folder: str, level: int = 3) -> DataFrame:
    """Rewrite each archive (`path`) into `folder` with one gzip member per record and return the combined index.

    Each file is decompressed in one streaming pass, preserving headers and content blocks byte for byte.
    Multi-member input is supported. Each output file gets a sidecar index with one JSON line per record.
    Null paths are skipped and duplicates are processed once. A corrupt file fails the job with its path in the error.
    """
    spark = archives.sparkSession
    folder = _ensure_empty_folder(spark, folder)
    paths = store(archives.select("path").dropna().distinct())

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                try:
                    _normalise_file(path, folder, level)
                except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                    raise ValueError(f"{path} is damaged: {error}") from error
            yield batch

    paths.repartition(max(paths.count(), 1)).mapInArrow(
        normalise_partition, "path string"
    ).count()
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's `path`, `offset`, `length` and metadata from a normalised folder's sidecar indexes."""
    entries = spark.read.json(
        folder, INDEX_SCHEMA, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    return entries.withColumn(
        "path", F.concat(F.lit(f"{files.qualify_path(spark, folder)}/"), "file")
    ).drop("file")


def read_pages(index: DataFrame) -> DataFrame:
    """Read the indexed responses and revisits as `page_id`, `url`, `record_type`, `refers_to` and `payload`.

    A revisit takes its payload from the response it references, and `refers_to` holds that response's page id.
    Both are null if the response is not in the index.
    """
    location = F.struct("path", "offset", "length")
    responses = index.where("record_type = 'response'")
    originals = responses.groupBy(F.col("record_id").alias("revisits")).agg(
        F.min(location).alias("original")
    )
    revisits = index.where("record_type = 'revisit'").join(
        store(originals), "revisits", "left"
    )
    entries = responses.unionByName(revisits, allowMissingColumns=True).select(
        "path", "offset", "length", "original"
    )
    splits = repartition_by_key(
        entries, "path", F.floor(F.col("offset") / _READ_SPLIT_BYTES)
    )
    schema = StructType.fromDDL(PAGE_SCHEMA)
    return splits.sortWithinPartitions("path", "offset").mapInArrow(
        partial(_read_page_batches, to_arrow_schema(schema)), schema
    )


def _ensure_empty_folder(spark: SparkSession, folder: str) -> str:
    if files.list_names(spark, folder, "*.warc.gz*"):
        raise FileExistsError(f"{folder} holds archives already")
    files.make_folder(spark, folder)
    return files.qualify_path(spark, folder)


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    captured: str,
    file_bytes: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    """Write one partition's archives. File names are deterministic, so a retried task overwrites its own output."""
    chunks = (
        batch[start : start + 256]
        for batch in batches
        for start in range(0, batch.num_rows, 256)
    )
    records = (
        _build_page_record(page, captured)
        for chunk in chunks
        for page in chunk.to_pylist()
    )
    for file_index, first_record in zip(count(), records):
        path = f"{folder}/pages-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
        with (
            new_file(path) as sink,
            gzip.GzipFile("", "wb", level, sink, mtime=0) as stream,
        ):
            bytes_written = 0
            for record in chain([first_record], records):
                bytes_written += stream.write(record)
                if bytes_written >= file_bytes:
                    break
        yield pa.record_batch({"path": [path]})


def _build_page_record(page: dict, captured: str) -> bytes:
    payload = page["payload"]
    revisit_target = page["revisits"]
    fields = {
        "WARC-Type": "revisit" if revisit_target else "response",
        "WARC-Record-ID": f"<{UUID(page['record_id'], version=3).urn}>",
        "WARC-Date": captured,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": revisit_target and _REVISIT_PROFILE,
        "WARC-Refers-To": revisit_target and f"<{UUID(revisit_target, version=3).urn}>",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    return serialise_record(
        fields, http_header if revisit_target else http_header + payload
    )


def _normalise_file(path: str, folder: str, level: int) -> None:
    # Hash the path to avoid collisions between files with the same name in different folders.
    stem = (
        posixpath.basename(path).removesuffix(".gz").removesuffix(".warc").lstrip("._")
    )
    name = f"{stem}-{sha256(path.encode()).hexdigest()[:16]}.warc.gz"
    with (
        open_file(path) as compressed,
        io.BufferedReader(gzip.GzipFile(fileobj=compressed), _BATCH_BYTES) as source,
        new_file(f"{folder}/{name}{INDEX_SUFFIX}") as sidecar,
        new_file(f"{folder}/{name}") as target,
    ):
        offset = 0
        while record := read_header(source):
            header, fields = record
            compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
            chunks = chain([header], read_block(source, fields), [RECORD_END])
            length = sum(
                target.write(compressor.compress(chunk)) for chunk in chunks
            ) + target.write(compressor.flush())
            entry = {
                "file": name,
                "offset": offset,
                "length": length,
                "record_type": fields.get("warc-type"),
                "record_id": fields.get("warc-record-id"),
                "revisits": fields.get("warc-refers-to"),
                "url": fields.get("warc-target-uri"),
            }
            sidecar.write(f"{json.dumps(entry)}\n".encode())
            offset += length


def _read_page_batches(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    open_cached = lru_cache(_MAX_OPEN_FILES)(open_file)

    @lru_cache(_MAX_OPEN_FILES)
    def read_record(
        path: str, offset: int, length: int
    ) -> tuple[dict[str, str], int | None, bytes]:
        stream = io.BytesIO(
            zlib.decompress(open_cached(path).read_at(length, offset), _GZIP_WBITS)
        )
        _, fields = read_header(stream)
        page_id = int(fields["page-id"]) if "page-id" in fields else None
        return (
            fields,
            page_id,
            extract_payload(fields, b"".join(read_block(stream, fields))),
        )

    pages, buffered_bytes = [], 0
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        original = entry.pop("original")
        fields, page_id, payload = read_record(**entry)
        refers_to = None
        if fields["warc-type"] == "revisit":
            _, refers_to, payload = (
                read_record(**original) if original else (None, None, None)
            )
        page = (
            page_id,
            fields.get("warc-target-uri"),
            fields["warc-type"],
            refers_to,
            payload,
        )
        pages.append(dict(zip(schema.names, page)))
        buffered_bytes += len(payload or b"") + entry["length"]
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(pages, schema)
            pages, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(pages, schema)
