"""Tests for the Parquet output of the character TF-IDF matrix."""

from postsignal.operators.terms import CharTerms
from postsignal.operators.tfidf import Vocabulary
from postsignal.queries import terms
from postsignal.queries.inputs import read_cleaned_posts


def test_matrix_output_is_lossless_and_smaller_than_default_parquet(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(terms, "scratch_folder", lambda *_: str(tmp_path))
    terms.char_tfidf(spark, data_dir)
    posts = read_cleaned_posts(spark, data_dir)
    Vocabulary.fit(posts, CharTerms()).weigh(posts, ["id"], "term_index").write.parquet(
        str(tmp_path / "plain")
    )
    actual_df, expected_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("matrix", "plain")
    )
    assert (
        actual_df.select(expected_df.columns)
        .toArrow()
        .sort_by("id")
        .equals(expected_df.toArrow().sort_by("id"))
    )
    sizes = [
        sum(file.stat().st_size for file in tmp_path.glob(f"{name}/*.parquet"))
        for name in ("matrix", "plain")
    ]
    assert sizes[0] < 0.9 * sizes[1]
