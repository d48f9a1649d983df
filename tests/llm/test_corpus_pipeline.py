"""Tests for the corpus pipeline, using synthetic documents that specific stages must drop or modify."""

import pytest

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    text,
    with_conflicting_columns,
    write_text_tables,
)
from tests.tables import read_run_report
from windrun.llm import packing
from windrun.llm.corpus import read_text_table

FOOTER = "\n".join(text(f"footer {line}", 8) for line in range(3))
BENCHMARK_ITEM = text("item", 30)
TEXTS = {
    1: f"{text(1, 60)}\n{FOOTER}",
    2: f"{text(2, 60)}\n{FOOTER}",
    3: FOOTER,
    4: text(4, 5000),
    5: f"{text(4, 5000)} extra",
    6: f"{text(6, 40)} {BENCHMARK_ITEM}",
    7: "buy $$$ now " * 30,
    None: text(8, 60),
}


@pytest.fixture
def data_dir(spark, tmp_path):
    rows = [*TEXTS.items(), (4, TEXTS[4]), *enumerate(EDGE_CASE_TEXTS, 10)]
    documents = [
        (doc_id, doc_text, None, "web", len(doc_text or ""))
        for doc_id, doc_text in rows
    ]
    return write_text_tables(
        tmp_path, documents=documents, benchmark=[(1, BENCHMARK_ITEM), (None, None)]
    )


def test_applies_every_stage_and_resumes_on_rerun(spark, data_dir, out, monkeypatch):
    packed_rows = corpus_pipeline.run(spark, data_dir, out).collect()
    assert {chunk.doc_id for chunk in packed_rows} == {1, 2, 4, None}
    assert list(read_run_report(out, "corpus_pipeline").values()) == [
        8,
        7,
        5,
        4,
        len(packed_rows),
    ]

    clean_df = spark.read.parquet(f"{out}/stages/benchmark_decontamination")
    assert clean_df.dtypes == read_text_table(spark, data_dir, "documents").dtypes
    expected = {1: TEXTS[1], 2: text(2, 60), 4: TEXTS[4], None: TEXTS[None]}
    assert {row.doc_id: row[1:] for row in clean_df.collect()} == {
        doc_id: (doc_text, None, "web", len(doc_text))
        for doc_id, doc_text in expected.items()
    }

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(spark, data_dir, out).count() == len(packed_rows)
    monkeypatch.setattr(packing, "CAPACITY", 512)
    with pytest.raises(TypeError, match="not callable"):
        corpus_pipeline.run(spark, data_dir, out)


def test_drops_near_duplicates_leaks_and_short_documents_after_line_dedup(
    spark, tmp_path
):
    lines = [text(f"line {i}", 40) for i in range(150)]
    item_parts = text("first half", 24), text("second half", 16)
    texts = [
        "\n".join(lines),
        "\n".join([f"{lines[0]} edited", *lines[1:]]),
        f"{text(2, 40)}\n{item_parts[0]}\n{item_parts[1]}",
        f"{text(3, 40)}\n{item_parts[0]}\n{item_parts[1]} too",
        f"{text(4, 10)}\n{lines[7]}",
        f"{text(5, 40)}\n{lines[7]}",
    ]
    input_dir = write_text_tables(
        tmp_path,
        documents=list(enumerate(texts)),
        benchmark=[(1, " ".join(item_parts))],
    )
    assert {
        chunk.doc_id for chunk in corpus_pipeline.run(spark, input_dir).collect()
    } == {0, 5}


def test_stages_preserve_columns_that_conflict_with_internal_names(spark, data_dir):
    conflicting_names = (
        "kept",
        "n_removed",
        "identity",
        "version",
        "first",
        "contaminated",
        "length",
        "ids",
        "offset",
    )
    docs_df = with_conflicting_columns(
        read_text_table(spark, data_dir, "documents"), *conflicting_names
    )
    assert (
        corpus_pipeline.pack_sequences(spark, docs_df, data_dir)
        .filter("piece = 0")
        .count()
        == docs_df.count()
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, data_dir)
        assert result_df.dtypes == docs_df.dtypes and {
            row[5:] for row in result_df.collect()
        } == {tuple(docs_df.columns[5:])}


def test_line_dedup_removes_single_line_footer_and_duplicate_document(spark, tmp_path):
    footer = text("footer", 8)
    texts = [f"{text(1, 60)}\n{footer}", f"{text(2, 60)}\n{footer}", text(1, 60)]
    input_dir = write_text_tables(tmp_path, documents=list(enumerate(texts)))
    deduped_df = corpus_pipeline.delete_repeated_lines(
        spark, read_text_table(spark, input_dir, "documents"), input_dir
    )
    assert {row.doc_id: row.text for row in deduped_df.collect()} == {
        0: texts[0],
        1: text(2, 60),
    }


def test_empty_input_returns_no_chunks(spark, empty_text_dir):
    assert corpus_pipeline.run(spark, empty_text_dir).isEmpty()
