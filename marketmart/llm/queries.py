"""Queries that run the corpus operators with production settings on the tables in a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sha2,
    size,
    trim,
)

from marketmart.llm import warc
from marketmart.llm.corpus import ASCII_WHITESPACE, read_table
from marketmart.llm.decontamination import flag_contaminated
from marketmart.llm.html_text import extract_text
from marketmart.llm.lexical_search import rank_documents
from marketmart.llm.line_templates import remove_template_lines
from marketmart.llm.packing import pack_with_checksums
from marketmart.llm.quality import judge_quality
from marketmart.llm.sharding import assign_shards
from marketmart.llm.simhash import near_duplicate_groups
from marketmart.llm.substrings import remove_repeated_substrings
from marketmart.llm.token_counts import count_section_tokens
from marketmart.runtime import new_work_dir


def substring_dedup(spark: SparkSession, location: str) -> DataFrame:
    """Remove duplicate spans of 20 or more words and hash each document's remaining words."""
    deduplicated = remove_repeated_substrings(
        read_table(spark, location, "documents"), window=20
    )
    normalized_text = trim(
        regexp_replace("text", rf"[{ASCII_WHITESPACE}]{{2,}}|[\x09-\x0D]", " ")
    )
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def shard_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating identical texts."""
    return assign_shards(
        read_table(spark, location, "documents"), shard_count=8
    ).select(
        "doc_id",
        "size",
        col("checksum").alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count the tokens in each document's first line and in each subsequent paragraph."""
    return count_section_tokens(read_table(spark, location, "documents"))


def simhash_groups(spark: SparkSession, location: str) -> DataFrame:
    """Cluster documents by linking SimHash fingerprints within a Hamming distance of 3."""
    documents = read_table(spark, location, "documents")
    groups = near_duplicate_groups(documents, shingle_length=3, max_distance=3)
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def line_dedup(spark: SparkSession, location: str) -> DataFrame:
    """Remove and report boilerplate lines whose template recurs across documents."""
    documents = read_table(spark, location, "documents").select("doc_id", "text")
    cleaned = remove_template_lines(documents, report="dropped_lines")
    return cleaned.withColumn("n_dropped", size("dropped_lines").cast("long"))


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Classify documents using quality rules with a bounded false rejection rate per language."""
    documents, labels = (
        read_table(spark, location, name) for name in ("documents", "labels")
    )
    return judge_quality(documents, labels).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed_rules",
        "level",
        "certified",
    )


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different parameters."""
    documents, items = (
        read_table(spark, location, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(documents, items)


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """Extract the visible text from each HTML page."""
    return extract_text(read_table(spark, location, "pages"))


def archive_pages(spark: SparkSession, location: str) -> DataFrame:
    """Write pages as WARC, make the archives seekable, and summarize the records read back."""
    work_dir = new_work_dir(spark, "archives")
    streams_dir = f"{work_dir}/streams"
    seekable_dir = f"{work_dir}/seekable"
    warc.write_archives(read_table(spark, location, "pages"), streams_dir)
    corrupt = (
        warc.normalise_archives(spark, streams_dir, seekable_dir)
        .filter("damage IS NOT NULL")
        .first()
    )
    if corrupt:
        raise OSError(f"{corrupt.source} was not written whole: {corrupt.damage}")
    return warc.resolve_revisits(
        warc.read_records(warc.read_index(spark, seekable_dir)),
        payload_bytes=octet_length("payload").cast("long"),
        payload_digest=sha2("payload", 256),
    ).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_pieces(spark: SparkSession, location: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, with a checksum for each piece."""
    return pack_with_checksums(read_table(spark, location, "documents"))


def benchmark_search(spark: SparkSession, location: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    documents, items = (
        read_table(spark, location, name) for name in ("documents", "benchmark")
    )
    return rank_documents(documents, items, k=10)
