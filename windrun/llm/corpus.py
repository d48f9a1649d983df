"""Schemas for the text tables in a data directory, and column expressions shared by the operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrun.operators.bloom import apply_bloom_filter
from windrun.workspace import materialize

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<double>",
}

# A word is a sequence of characters other than ASCII whitespace.
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
WHITE_SPACE = " \t\n\x0b\x0c\r"


def read_text_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table using its schema from `TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def text_or_empty(column_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column_name).cast("string"), F.lit(""))


def text_to_words(text: Column) -> Column:
    """Split text into words, using literal replacements and a single-character split to avoid regex matching."""
    for character in WHITE_SPACE[1:]:
        text = F.replace(text, F.lit(character), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def text_to_lines(text: Column) -> Column:
    """Split text on line feeds, keeping empty lines."""
    return F.split(text, "\n")


def has_word(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character."""
    return text.rlike(WORD_CHARACTER)


def text_version() -> Column:
    """Hash `text` to distinguish rows with the same `doc_id` but different content."""
    return F.hash(text_or_empty())


def measure_texts(
    documents: DataFrame,
    measure: Callable[[DataFrame], DataFrame],
    originals: DataFrame | None = None,
) -> DataFrame:
    """Apply `measure` to each document's `doc_id`, `version` and non-null `text`. It must preserve the first two.

    Removing duplicate lines can hide near-duplicates and benchmark leakage. If a document differs from its text in
    `originals`, that text is therefore also measured, under the document's current version. This skips null ids and
    ids with multiple distinct originals. Text is never shuffled.
    """

    def select_versioned_text(df: DataFrame) -> DataFrame:
        columns = F.col("doc_id").cast("bigint"), text_version(), text_or_empty()
        return df.select(*columns).toDF("doc_id", "version", "text")

    current_texts = select_versioned_text(documents)
    if originals is None:
        return measure(current_texts)
    original_texts = select_versioned_text(originals)
    original_versions = original_texts.groupBy("doc_id").agg(
        F.min("version").alias("first"), F.max("version").alias("last")
    )
    changed_versions = (
        current_texts.select("doc_id", "version")
        .join(original_versions, "doc_id")
        .filter("first = last AND version != first")
    )
    edited_keys = materialize(
        changed_versions.select("doc_id", "version").distinct(), "edited"
    )
    original_results = (
        measure(apply_bloom_filter(original_texts, edited_keys.select("doc_id")))
        .drop("version")
        .join(edited_keys, "doc_id")
    )
    return measure(current_texts).unionByName(original_results)


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the `doc_id` string modulo `num_folds` equals `fold`. Null ids match every fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(True)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for every element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


class PassthroughColumns:
    """Temporarily aliases passthrough columns to avoid name collisions with an operator's intermediate columns."""

    def __init__(self, df: DataFrame, *input_columns: str) -> None:
        self._names = {
            name if name in input_columns else f"_carried_{index}": name
            for index, name in enumerate(df.columns)
        }
        self.table = df.toDF(*self._names)

    def restore(self, result: DataFrame, *added_columns: str) -> DataFrame:
        """Restore the original column names and append `added_columns`, replacing any columns with the same name."""
        original_columns = [
            F.col(alias).alias(name)
            for alias, name in self._names.items()
            if name.lower() not in added_columns
        ]
        return result.select(*original_columns, *added_columns)
