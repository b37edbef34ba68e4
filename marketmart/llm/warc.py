"""Write pages as WARC archives, make archives seekable, and read them in parallel.

An archive compressed as a single gzip stream is not splittable: one task must read it from the
start. Normalisation pays that cost once. It rewrites each record as a separate gzip member and
stores the offsets in a sidecar index, giving every task random access to the records.

Directories must be on a file system accessible to both Spark and pyarrow, such as HDFS or S3.
"""

import hashlib
import json
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    when,
)

from marketmart.functions.text import deterministic_uuid
from marketmart.llm.corpus import map_batches, deduplicate_by_id, text_or_empty
from marketmart.llm.warc_format import (
    CRLF,
    CORRUPTION_ERRORS,
    RECORD_END,
    iter_gzip_members,
    parse_gzip_member,
)
from marketmart.operators.joins import lookup_join
from marketmart.runtime import materialize_as_parquet
from marketmart.sources import files

PAGE_ID_FIELD = "WARC-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX_SUFFIX = ".idx"
_INDEX_SCHEMA = "archive string, offset long, length long, record_id string, record_type string, url string"
_RECORDS_SCHEMA = (
    "archive string, offset long, fields map<string, string>, payload binary"
)

# Archives are read in byte ranges, with several ranges per task.
_READ_RANGE_BYTES = 1 << 21
_TASK_BYTES = 1 << 25


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
) -> None:
    """Write one WARC record per page (`page_id`, `url`, `html`) to a new directory.

    Each task writes one gzip stream. Identical payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the lowest id becomes a response record, and the others become
    revisit records that reference it and have no payload.

    Null html is written as an empty payload and a null url as `urn:page:<id>`. Whitespace and
    control characters in a url are replaced with `%20`. Rows with a null id are dropped, duplicate
    ids are written once (see `deduplicate_by_id`), other columns are ignored, and empty input
    produces no records.
    """
    pages = deduplicate_by_id(pages.select("page_id", "url", "html"), "page_id", "html")
    url = regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    pages = pages.select(
        "page_id",
        coalesce(url, concat(lit("urn:page:"), "page_id")).alias("url"),
        text_or_empty("html"),
        sha2(text_or_empty("html"), 256).alias("digest"),
    )
    digests = materialize_as_parquet(
        pages.filter(octet_length("html") >= min_revisit_bytes).drop("html")
    )
    originals = digests.groupBy("digest").agg(
        F.min(struct("page_id", "url")).alias("original")
    )
    revisits = materialize_as_parquet(
        lookup_join(digests, originals, ["digest"])
        .filter("page_id != original.page_id")
        .select("page_id", "original")
    )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = pages.join(revisits, "page_id", "left").select(_format_record(warc_date))
    # Use the fastest compression level, since normalisation will recompress these files.
    writer = records.write.option("zlib.compress.level", "BEST_SPEED")
    writer.text(output_dir, compression="gzip", lineSep=RECORD_END.decode())


def normalise_archives(
    spark: SparkSession, source: str, target: str, *, compression_level: int = 3
) -> DataFrame:
    """Rewrite the `*.gz` archives under `source` to a new directory, one gzip member per record.

    Each archive gets a sidecar index with one JSON line per record. Files are published atomically
    under deterministic names, index last, so task retries are idempotent. A corrupt archive is
    reported, and the records before the corruption are kept. Memory usage scales with the largest
    record rather than the archive size.

    Returns:
        One row per source file with `source`, the new `archive`, `n_records` and `damage` (the
        corruption error message, or null).

    Raises:
        FileExistsError: If `target` already exists.
    """
    if files.exists(spark, target):
        raise FileExistsError(target)
    files.make_dirs(spark, target)
    source_files = spark.read.load(
        source, "binaryFile", pathGlobFilter="*.gz", recursiveFileLookup=True
    )
    normalise_fn = partial(
        _normalise_batches,
        target=files.qualify_path(spark, target),
        level=compression_level,
    )
    report_schema = "source string, archive string, n_records long, damage string"
    return materialize_as_parquet(
        map_batches(source_files.select("path"), normalise_fn, report_schema)
    )


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the sidecar indexes of normalised archives.

    Returns:
        One row per record with `archive`, `offset`, `length`, `record_id`, `record_type` and `url`.
    """
    index = spark.read.json(
        archive_dir, schema=_INDEX_SCHEMA, pathGlobFilter=f"*{_INDEX_SUFFIX}"
    )
    prefix = lit(f"{files.qualify_path(spark, archive_dir)}/")
    return index.withColumn("archive", concat(prefix, "archive"))


def read_records(index: DataFrame) -> DataFrame:
    """Read the records referenced by `read_index` rows. Filter the index first to read a subset.

    Returns:
        One row per record with `archive`, `offset`, `fields` (headers keyed by lowercase name) and
        `payload`.
    """
    locations = index.select("archive", "offset", "length")
    n_partitions = max(
        (locations.agg(F.sum("length")).first()[0] or 0) // _TASK_BYTES,
        index.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned = locations.repartition(
        n_partitions, "archive", floor(col("offset") / _READ_RANGE_BYTES)
    )
    return map_batches(
        partitioned.sortWithinPartitions("archive", "offset"), _read, _RECORDS_SCHEMA
    )


def resolve_revisits(records: DataFrame, **measures: Column) -> DataFrame:
    """Compute payload measures for response records and propagate them to their revisits.

    A revisit whose response is missing from `records` gets nulls.

    Args:
        measures: Named column expressions derived from `payload`. Only these are joined from a
            response to its revisits, so the payload is not shuffled unless it is itself a measure.

    Returns:
        One row per response or revisit with `page_id`, `url`, `record_type`, the measures and
        `refers_to` (for a revisit, the `page_id` of its response).
    """
    fields = col("fields")
    is_revisit = col("record_type") == "revisit"
    page_id = fields[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id")
    content = struct(page_id, *(value.alias(name) for name, value in measures.items()))
    parsed_records = materialize_as_parquet(
        records.filter(fields["warc-type"].isin("response", "revisit")).select(
            page_id,
            fields["warc-target-uri"].alias("url"),
            fields["warc-type"].alias("record_type"),
            coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
                "response_id"
            ),
            content.alias("content"),
        )
    )
    responses = parsed_records.filter(~is_revisit)
    content_lookup = responses.select("response_id", "content").dropDuplicates(
        ["response_id"]
    )
    revisits = parsed_records.filter(is_revisit).drop("content")
    return responses.unionByName(
        lookup_join(revisits, content_lookup, ["response_id"], "left")
    ).select(
        "page_id",
        "url",
        "record_type",
        *(col("content")[name].alias(name) for name in measures),
        when(is_revisit, col("content.page_id")).alias("refers_to"),
    )


def _format_record(warc_date: str) -> Column:
    """Serialize a page as a WARC record, without the trailing record terminator."""
    html, original = col("html"), col("original")
    is_revisit = original.isNotNull()

    def build_record_id(page_id: Column) -> Column:
        record_uuid = deterministic_uuid(page_id, col("digest"), lit(warc_date))
        return concat(lit("<urn:uuid:"), record_uuid, lit(">"))

    def format_header(first_line: str, fields: dict[str, Column]) -> Column:
        lines = (concat(lit(f"{name}: "), value) for name, value in fields.items())
        return concat_ws(CRLF, lit(first_line), *lines, lit(CRLF))

    http_header = format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": octet_length(html),
        },
    )
    payload = when(is_revisit, "").otherwise(html)
    warc_header = format_header(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": build_record_id(col("page_id")),
            "WARC-Date": lit(warc_date),
            "WARC-Target-URI": col("url"),
            PAGE_ID_FIELD: col("page_id"),
            "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
            "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": when(is_revisit, build_record_id(original["page_id"])),
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": when(is_revisit, warc_date),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": octet_length(http_header) + octet_length(payload),
        },
    )
    return concat(warc_header, http_header, payload)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Return the pyarrow file system and path for a fully qualified Hadoop path."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))


def _normalise_batches(
    batches: Iterable[pa.RecordBatch], target: str, level: int
) -> Iterator[list[tuple]]:
    for batch in batches:
        yield [
            _normalise_file(source, target, level)
            for source in batch["path"].to_pylist()
        ]


def _normalise_file(
    source: str, target: str, level: int
) -> tuple[str, str, int, str | None]:
    (source_fs, source_path), (target_fs, target_dir) = _resolve_filesystem(
        source
    ), _resolve_filesystem(target)
    stem = re.sub(r"[^\w-]", "-", posixpath.basename(source_path).partition(".")[0])
    archive_name = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
    temp_path = f"{target_dir}/_draft-{uuid.uuid4().hex}"
    n_records, offset, error_message = 0, 0, None
    with (
        source_fs.open_input_stream(source_path, compression=None) as stream,
        target_fs.open_output_stream(temp_path, None, _READ_RANGE_BYTES) as archive,
        target_fs.open_output_stream(
            temp_path + _INDEX_SUFFIX, None, _READ_RANGE_BYTES
        ) as index,
    ):
        try:
            for fields, member in iter_gzip_members(stream, level):
                entry = {
                    "archive": archive_name,
                    "offset": offset,
                    "length": len(member),
                    "record_id": fields.get("warc-record-id"),
                    "record_type": fields.get("warc-type"),
                    "url": fields.get("warc-target-uri"),
                }
                archive.write(member)
                index.write(f"{json.dumps(entry)}\n".encode())
                n_records, offset = n_records + 1, offset + len(member)
        except CORRUPTION_ERRORS as error:
            error_message = str(error)
    for suffix in ("", _INDEX_SUFFIX):
        target_fs.move(temp_path + suffix, f"{target_dir}/{archive_name}{suffix}")
    return source, f"{target}/{archive_name}", n_records, error_message


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
    locations = (loc for batch in batches for loc in zip(*batch.to_pydict().values()))
    for (archive, _), group in groupby(
        locations, lambda loc: (loc[0], loc[1] // _READ_RANGE_BYTES)
    ):
        member_spans = [(offset, offset + length) for _, offset, length in group]
        base_offset, (fs, path) = member_spans[0][0], _resolve_filesystem(archive)
        with fs.open_input_file(path) as file:
            data = file.read_at(member_spans[-1][1] - base_offset, base_offset)
        yield [
            (
                archive,
                start,
                *parse_gzip_member(data[start - base_offset : end - base_offset]),
            )
            for start, end in member_spans
        ]
