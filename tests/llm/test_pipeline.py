import pytest

import corpus_pipeline
from postsignal.llm.__main__ import main
from postsignal.llm.scratch import materialize
from postsignal.llm.tables import CORPUS_TABLE_SCHEMAS, read_corpus_table
from tests.llm.made_up import replace_every_nth, table, split_words


def apply_stages(spark, docs, data_dir) -> list[list[int | None]]:
    """Run the pipeline stages in order and return the document IDs output by each."""
    columns, ids_by_stage = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, data_dir), name)
        ids_by_stage.append([row.doc_id for row in docs.select("doc_id").collect()])
    return ids_by_stage


@pytest.fixture(scope="module")
def clean_documents(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir)
    return (
        read_corpus_table(spark, small_dir, "documents")
        .join(packed, "doc_id", "semi")
        .orderBy("doc_id")
        .collect()
    )


def test_each_stage_drops_expected_injected_rows(spark, small_dir, clean_documents):
    first, second, third, fourth = [
        row for row in clean_documents if row.n_chars > 1500
    ][:4]
    benchmark_text = read_corpus_table(spark, small_dir, "benchmark").first().text
    reversed_texts = [
        " ".join(reversed(row.text.split(" "))) for row in (second, third, fourth)
    ]
    # Inject synthetic low-quality rows, duplicates and a benchmark leak, derived from the corpus texts.
    injected = {
        1001: None,
        1002: "",
        1003: first.text.replace(" ", "### "),
        1004: first.text,
    }
    injected |= {
        1005: first.text + " One more line.",
        1006: f"{reversed_texts[0]}\n{benchmark_text}",
    }
    injected |= {1007: reversed_texts[1], None: reversed_texts[2]}
    rows = [*read_corpus_table(spark, small_dir, "documents").collect(), second]
    rows += [(doc_id, text, None, None, None) for doc_id, text in injected.items()]
    ids_by_stage = apply_stages(
        spark,
        table(spark, list(map(tuple, rows)), CORPUS_TABLE_SCHEMAS["documents"]),
        small_dir,
    )
    assert [set(ids) & injected.keys() for ids in ids_by_stage] == [
        {1004, 1005, 1006, 1007, None},
        {1004, 1005, 1006, 1007, None},
        {1006, 1007, None},
        {1007, None},
        {1007, None},
    ]
    assert [ids.count(second.doc_id) for ids in ids_by_stage[:4]] == [2, 2, 1, 1]
    assert set(ids_by_stage[-1]) - injected.keys() == {
        row.doc_id for row in clean_documents
    }


@pytest.mark.parametrize("n_copies", [1, 12])
def test_drops_documents_with_edited_or_quoted_benchmark_items(
    spark, small_dir, clean_documents, n_copies
):
    docs, benchmark = (
        read_corpus_table(spark, small_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    corpus = " ".join(word for row in docs for word in split_words(row.text))
    items = [split_words(row.text) for row in benchmark]
    first, second = [
        words for words in items if len(words) >= 40 and " ".join(words) not in corpus
    ][:2]
    # Build synthetic leaks from benchmark items and inject each into a different document.
    leaks = [" ".join(replace_every_nth(5, first)), " ".join(second[10:30])] * n_copies
    target_ids = [row.doc_id for row in clean_documents if row.n_chars > 1500][
        : len(leaks)
    ]
    injected = dict(zip(target_ids, leaks, strict=True))
    rows = [
        (doc_id, f"{text}\n{injected[doc_id]}." if doc_id in injected else text, *rest)
        for doc_id, text, *rest in docs
    ]
    ids_by_stage = apply_stages(
        spark, table(spark, rows, CORPUS_TABLE_SCHEMAS["documents"]), small_dir
    )
    assert [set(ids) & injected.keys() for ids in ids_by_stage[2:]] == [
        set(injected),
        set(),
        set(),
    ]


def test_empty_table(spark, small_dir):
    assert (
        apply_stages(
            spark, table(spark, [], CORPUS_TABLE_SCHEMAS["documents"]), small_dir
        )
        == [[]] * 5
    )


def test_job_runs_from_cli(spark, small_dir, tmp_path):
    main(["document-quality", small_dir, str(tmp_path / "scores")])
    n_docs = read_corpus_table(spark, small_dir, "documents").count()
    assert spark.read.parquet(str(tmp_path / "scores")).count() == n_docs
