"""From raw documents to packed training sequences, in five stages.

    spark-submit --py-files windrun.zip corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage's output is checkpointed to Parquet and read by the next, so losing an executor only reruns one stage's tasks.
All stages except the last preserve their input columns, regardless of name, and every stage returns an empty DataFrame
for empty input. See each stage's underlying operator for how it handles null ids, null, empty and very long texts, ties
and duplicate rows.

Line deduplication can remove the lines needed to detect near-duplicates and benchmark contamination. The two stages
that follow it therefore check both a document's original text in the data directory and its remaining text.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from windrun.llm import decontamination, line_dedup, packing, quality_rules, simhash
from windrun.llm.corpus import read_text_table
from windrun.llm.subwords import read_tokenizer_definition
from windrun.session import build_session
from windrun.sources.output import JobOutput
from windrun.sources.tables import fingerprint_tables


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality_rules.drop_rejected(docs)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents that then fail the quality rules."""
    return line_dedup.drop_repeated_runs(
        docs, worth_keeping=quality_rules.evaluate_rules()["kept"]
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of texts with similar SimHash fingerprints."""
    return simhash.drop_near_duplicates(
        docs, originals=read_text_table(spark, sf_dir, "documents")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose current or original text contains an item from the benchmark table in `sf_dir`."""
    originals, benchmark = (
        read_text_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.drop_contaminated(docs, benchmark, originals=originals)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize, split and pack documents, returning one row per chunk with its token ids, sequence and offset."""
    return packing.pack_pieces(packing.tokenize_and_split(docs))


STAGES = [
    ("quality_rules", filter_by_rules),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed chunks.

    Stage outputs and a row count report are written to `output_dir`, which defaults to a new directory under
    `spark.checkpoint.dir`. A rerun with the same input, stages, settings and tokenizer resumes after the last
    completed stage.
    """
    output = JobOutput(spark, output_dir, "corpus_pipeline")
    fingerprint = fingerprint_tables(
        spark,
        sf_dir,
        ["documents", "benchmark"],
        [name for name, _ in STAGES],
        *_get_stage_settings()
    )
    docs = read_text_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = output.stage(name, lambda: stage(spark, docs, sf_dir), fingerprint)
    output.report()
    return docs


def _get_stage_settings() -> list[object]:
    return [
        (quality_rules.RULES, sorted(quality_rules.STOP_WORDS)),
        line_dedup.MIN_WORDS,
        (simhash.SHINGLE_WORDS, simhash.HAMMING_RADIUS),
        decontamination.THRESHOLDS,
        (packing.CAPACITY, packing.EOS_TOKEN_ID, read_tokenizer_definition()),
    ]


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="the folder for the stages' tables")
    arguments = parser.parse_args()
    run(
        build_session("windrun corpus pipeline"),
        arguments.data_dir,
        arguments.output_dir,
    )
