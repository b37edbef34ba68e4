"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing the `labels` and
`benchmark` tables. All stages except the last preserve the input schema. Every stage drops rows
with a null `doc_id`, deduplicates on `doc_id`, treats null text as empty, processes text of any
length without truncation, and returns an empty DataFrame for empty input.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from marketmart.llm.corpus import ASCII_WHITESPACE, WORD, read_table
from marketmart.llm.decontamination import drop_contaminated
from marketmart.llm.line_templates import remove_template_lines
from marketmart.llm.packing import assemble_sequences, pack_documents
from marketmart.llm.quality import MIN_WORDS, drop_low_quality
from marketmart.llm.simhash import drop_near_duplicates
from marketmart.llm.stages import run_stages
from marketmart.runtime import build_session, new_work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and junk documents using thresholds calibrated on the labels."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring template lines, drop documents left too short and recompute `n_chars`."""
    has_enough_words = col("text").rlike(
        rf"\A(?:[{ASCII_WHITESPACE}]*+(?>{WORD})){{{MIN_WORDS}}}"
    )
    cleaned_df = remove_template_lines(docs).filter(has_enough_words)
    return cleaned_df.withColumn("n_chars", length("text").cast("long"))


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest ID in each cluster."""
    return drop_near_duplicates(docs, shingle_length=3, max_distance=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with different parameters."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk of token IDs a position in a sequence."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_dedup", simhash_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(
    spark: SparkSession, sf_dir: str, *, work_folder: str | None = None
) -> DataFrame:
    """Run the stages on `documents`, checkpointing each output as Parquet for the next stage.

    Args:
        work_folder: Directory for stage outputs. Defaults to a new directory in shared storage.
            Pass the directory of an interrupted run to resume after its last completed stage.
    """
    return run_stages(
        spark, STAGES, sf_dir, work_folder or new_work_dir(spark, "pipeline")
    )


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    parser.add_argument(
        "--work", help="a shared folder for the stages; name it again to resume"
    )
    args = parser.parse_args()
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(message)s")
    chunks_df = run(build_session(), args.tables, work_folder=args.work)
    assemble_sequences(chunks_df).write.parquet(args.output)


if __name__ == "__main__":
    main()
