"""Jobs that run the operators on the tables in a data directory with production settings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrun.llm import (
    capture_index,
    chat,
    classifier,
    clustering,
    decontamination,
    fill_in_middle,
    line_dedup,
    lm_scoring,
    minhash,
    packing,
    quality_rules,
    simhash,
    substring_dedup,
    warc,
)
from windrun.llm.corpus import in_fold, read_text_table, text_or_empty, text_to_words
from windrun.workspace import get_unique_scratch_path


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; report word counts and a digest of the remaining words."""
    deduplicated = substring_dedup.remove_repeated_passages(
        _read_documents(spark, data_dir)
    )
    digest = F.sha2(F.array_join(text_to_words(text_or_empty()), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    groups = simhash.group_near_duplicates(_read_documents(spark, data_dir))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing lines and runs of lines that occur earlier in the corpus."""
    return line_dedup.remove_repeated_runs(_read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_removed", "text"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's metrics, whether it is too short or repetitive, and whether it passes all quality rules."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.name for rule in quality_rules.BASE_RULES])
    )
    return quality_rules.apply_rules(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matched benchmark items and maximum coverage of any item."""
    benchmark = read_text_table(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(
        _read_documents(spark, data_dir), benchmark
    ).selectExpr(
        "doc_id",
        "contaminated",
        "size(item_ids) AS n_items",
        "max_coverage",
        "array_join(item_ids, ',') AS items",
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Predict each document's probability of being high quality, holding a quarter of the labels out of training."""
    documents = _read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    train_labels = read_text_table(spark, data_dir, "labels").filter(~held_out)
    model = classifier.train_classifier(
        classifier.sample_labelled_documents(documents, train_labels, "quality")
    )
    predicted = (F.col("score") >= threshold).cast("int")
    return model.score(documents).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under unigram and attention models, both trained with a 1/7 holdout."""
    return lm_scoring.train_and_score(
        _read_documents(spark, data_dir), in_fold(7, 2), tokenizer_file=tokenizer_file
    )[1]


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    captured_at: datetime = datetime(1970, 1, 1),
) -> DataFrame:
    """Write the pages as WARC archives, read them back into a capture index, and return each page's record metadata.

    `capture_no` is the page's position in its URL's history. Pages have no timestamps, so all records use `captured_at`.
    """
    pages = read_text_table(spark, data_dir, "pages")
    archives = warc.write_archives(
        pages, output_dir or get_unique_scratch_path(spark, "warc"), captured_at
    )
    index = capture_index.build_index(warc.read_archives(archives))
    return capture_index.add_capture_history(warc.resolve_revisits(index)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "capture_no",
    )


def chat_windows(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Format conversations as chat-templated windows of at most 2048 tokens, each with its loss mask spans."""
    return chat.format_conversations(
        read_text_table(spark, data_dir, "conversations"), tokenizer_file=tokenizer_file
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack document chunks into 4096-token sequences and return each chunk's position and token id checksum."""
    chunks = packing.tokenize_and_split(
        _read_documents(spark, data_dir), tokenizer_file
    )
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's line-level fill-in-the-middle split, with digests of the output and the restored text."""
    restored = fill_in_middle.restore(F.col("text"), F.col("form"))
    return fill_in_middle.apply_fim(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vector to one of 16 clusters; return its squared distance, cluster inertia and centroid digest."""
    assignments, clusters = clustering.cluster_vectors(
        read_text_table(spark, data_dir, "embeddings")
    )
    (total_inertia,) = clusters.agg(F.sum("inertia")).first()
    cluster_stats = clusters.select(
        "cluster",
        F.col("inertia").try_cast("bigint").alias("cluster_inertia"),
        F.lit(total_inertia).try_cast("bigint").alias("inertia"),
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"),
    )
    joined = assignments.join(F.broadcast(cluster_stats), "cluster")
    return joined.select(
        "vec_id", "cluster", "distance", *cluster_stats.columns[1:], "n_measured"
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by a 5-word shingle Jaccard similarity of at least 0.85, and flag one per group to keep."""
    return minhash.group_similar(_read_documents(spark, data_dir))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(spark, data_dir, "documents").select("doc_id", "text")
