import numpy as np
import pytest

from postsignal.llm.cliques import find_cliques
from postsignal.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from postsignal.llm.embedding_duplicates import (
    BLOCK_VECTORS,
    find_embedding_duplicate_groups,
)
from postsignal.llm.sign_sketches import (
    hamming_distances,
    max_hamming_distance,
    compute_sign_sketches,
    sketches_to_words,
)
from postsignal.session import session_defaults
from tests.llm.made_up import find_connected_components, table

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def clustered_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Generate labelled vectors: a tight cluster, a loose one near the threshold, many pairs and exact duplicates."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(102, 64))
    cluster_ids = np.concatenate(
        [np.zeros(150, int), np.ones(100, int), np.repeat(np.arange(2, 102), 2)]
    )
    vectors = (
        centres[cluster_ids]
        + rng.normal(size=(450, 64)) * np.where(cluster_ids == 0, 0.17, 0.26)[:, None]
    )
    indices = np.concatenate([np.arange(450), np.full(40, 3), np.full(5, 160)])
    return vectors[indices].astype(np.float32), (rng.random(len(indices)) < 0.1).astype(
        int
    )


def test_fast_transform_matches_hadamard_matrix_and_rotations_preserve_inner_products():
    matrix = np.kron(np.kron([[1, 1], [1, -1]], [[1, 1], [1, -1]]), [[1, 1], [1, -1]])
    assert hadamard_transform(np.eye(8)) == pytest.approx(matrix / np.sqrt(8))
    vectors = np.random.default_rng(0).normal(size=(5, 50))
    rotated = CrossPolytopeHash().rotate(vectors, 1, 0)
    assert rotated @ rotated.T == pytest.approx(vectors @ vectors.T)


def test_multiprobe_improves_recall_with_few_false_positives():
    assert (
        CrossPolytopeHash().recall(64, 0.93)
        > 0.99
        > CrossPolytopeHash(n_probes=1).recall(64, 0.93) + 0.2
    )
    assert CrossPolytopeHash().recall(64, 0) < 0.003


@pytest.mark.parametrize("dimension", [3, 64, 768])
def test_sketches_accept_pairs_at_threshold_and_reject_orthogonal_pairs(dimension):
    planes, _ = np.linalg.qr(np.random.default_rng(0).normal(size=(500, dimension, 2)))
    vectors = planes[:, :, 0], planes @ [0.93, np.sqrt(1 - 0.93**2)], planes[:, :, 1]
    anchor, similar, orthogonal = (
        sketches_to_words(compute_sign_sketches(rows, seed=0)) for rows in vectors
    )
    assert hamming_distances(anchor, similar).diagonal().max() <= max_hamming_distance(
        0.93
    )
    assert hamming_distances(
        anchor, orthogonal
    ).diagonal().min() > max_hamming_distance(0.93)


@pytest.mark.parametrize("block", [1024, 16])
def test_similar_pairs_sharing_a_bucket_are_counted_once(spark, request, block):
    if block < BLOCK_VECTORS.default:
        request.getfixturevalue("as_if_huge")
    vectors, labels = clustered_vectors()
    normalized = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    is_similar = (
        (normalized @ normalized.T >= 0.93)
        & np.equal.outer(labels, labels)
        & ~np.eye(len(normalized), dtype=bool)
    )
    buckets = CrossPolytopeHash().buckets(normalized)
    is_edge = is_similar & (buckets[:, None, :, None] == buckets[None, :, None, :]).any(
        axis=(2, 3)
    )
    assert is_edge.sum() > 0.98 * is_similar.sum()

    embeddings_df = table(
        spark,
        list(zip(range(len(normalized)), vectors.tolist(), labels.tolist())),
        SCHEMA,
    )
    with session_defaults(spark, {BLOCK_VECTORS.setting: str(block)}):
        actual = sorted(
            find_embedding_duplicate_groups(embeddings_df, 0.93, "label").collect()
        )
    _, degrees, component_ids, is_representative = map(np.array, zip(*actual))
    assert (is_edge.sum(axis=1) <= degrees).all() and (
        degrees <= is_similar.sum(axis=1)
    ).all()
    assert dict(enumerate(component_ids)) == find_connected_components(
        range(len(normalized)), np.argwhere(is_edge)
    )
    assert (is_representative == (component_ids == np.arange(len(normalized)))).all()


def test_most_of_tight_cluster_forms_a_valid_clique(spark):
    vectors = clustered_vectors()[0][:250].astype(float)
    rows = list(
        zip(
            range(250),
            vectors.tolist(),
            CrossPolytopeHash().buckets(vectors).tolist(),
            [1] * 250,
        )
    )
    schema = (
        "vec_id bigint, embedding array<double>, buckets array<bigint>, n_copies bigint"
    )
    actual = find_cliques(table(spark, rows, schema), 0.93, crowd=50).collect()
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for row in actual:
        neighbour_ids = [
            other.vec_id
            for other in actual
            if other.clique == row.clique and other != row
        ]
        assert (
            row.n_links == len(neighbour_ids)
            and (normalized[neighbour_ids] @ normalized[row.vec_id] >= 0.93).all()
        )
    assert max(row.n_links for row in actual) > 130


def test_edge_case_rows(spark):
    vector = [1.0, 2.0, 3.0]
    nan = float("nan")
    inf = float("inf")
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0, 0.0],
        [1.0, None, 3.0],
        [1.0, nan, 3.0],
        [1.0, inf, 3.0],
    ]
    rows = [
        (10 + index, embedding, 0)
        for index, embedding in enumerate(invalid_embeddings * 2)
    ]
    rows += [
        (1, vector, 0),
        (1, vector, 0),
        (2, [1e30, 2e30, 3e30], 0),
        (3, vector, 0),
        (None, vector, 0),
    ]
    rows += [
        (4, vector, 1),
        (5, vector, None),
        (6, vector, None),
        (7, [*vector, 0.0], 0),
        (8, [1.0] * 5000, 0),
    ]
    groups_df = find_embedding_duplicate_groups(
        table(spark, rows, SCHEMA), 0.93, "label"
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(4, 9), *range(10, 22))
    ]
    assert sorted(groups_df.collect()) == [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        *singletons,
    ]


def test_empty_table(spark):
    groups_df = find_embedding_duplicate_groups(table(spark, [], SCHEMA), 0.93)
    assert groups_df.collect() == []
    assert dict(groups_df.dtypes) == {
        "vec_id": "bigint",
        "n_links": "bigint",
        "component_id": "bigint",
        "kept": "boolean",
    }
