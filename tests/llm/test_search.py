import numpy as np
import pytest
from pyspark.sql.functions import lit

from accrue.llm.search import SearchConfig, quantize, segment_statistics, top_k
from tests.llm.texts import in_small_parts


def make_vectors_df(spark, rows, element_type="long"):
    return spark.createDataFrame(
        list(rows), f"vec_id long, embedding array<{element_type}>"
    )


def brute_force_search(matrix, query_ids, config):
    results = []
    for query_id in query_ids:
        if config.metric == "inner_product":
            scores, sign = matrix @ matrix[query_id], -1
        else:
            scores, sign = ((matrix - matrix[query_id]) ** 2).sum(axis=1), 1
        neighbors = [
            n for n in np.argsort(sign * scores, kind="stable") if n != query_id
        ][: config.k]
        results += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(neighbors, 1)
        ]
    return results


def generate_random_walks(count, dim):
    return np.random.default_rng(0).integers(-3, 4, (count, dim)).cumsum(axis=1)


@pytest.mark.parametrize("metric", ["inner_product", "squared_distance"])
@pytest.mark.parametrize("shape", ["smooth", "many ties", "huge"])
def test_top_k_matches_brute_force(spark, metric, shape):
    noise = np.random.default_rng(1).integers(-1, 2, (900, 5))
    matrix = {
        "smooth": generate_random_walks(900, 50),
        "many ties": noise,
        "huge": noise + 3 * 10**8,
    }[shape]
    matrix[::3] = matrix[0]
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    config = SearchConfig(7, metric, query_block=20, candidate_block=400)
    with in_small_parts(spark):
        actual = sorted(
            top_k(vectors_df.filter("vec_id % 20 = 0"), vectors_df, config).collect()
        )
    assert actual == brute_force_search(matrix, range(0, 900, 20), config)


def test_top_k_supports_floating_point_vectors(spark):
    matrix = generate_random_walks(200, 8) + np.random.default_rng(2).random((200, 8))
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()), "double")
    actual = np.array(sorted(top_k(vectors_df.limit(3), vectors_df).collect()))
    assert actual == pytest.approx(
        np.array(brute_force_search(matrix, range(3), SearchConfig()))
    )


def test_finer_segments_give_tighter_lower_bounds_that_prune_smooth_vectors():
    matrix = generate_random_walks(2000, 64).astype(float)
    levels = [
        *(segment_statistics(matrix, n_segments) for n_segments in (1, 4, 16)),
        matrix,
    ]
    distances = np.array([((level - level[0]) ** 2).sum(axis=1) for level in levels])
    assert (np.diff(distances, axis=0) > -1e-6).all()
    assert (distances[2] <= np.sort(distances[3])[20]).mean() < 0.03


def test_handles_invalid_duplicate_and_variable_length_vectors(spark):
    nan, inf = float("nan"), float("inf")
    invalid_rows = [
        (None, [9.0]),
        (1, None),
        (2, [None, 1.0]),
        (3, [nan]),
        (4, [inf]),
        (5, [1e30]),
    ]
    valid_rows = [
        (0, [1.0, -0.26]),
        (6, [2.0]),
        (6, [2.0]),
        (6, [0.0]),
        (7, []),
        (8, [0.0, 1.0, 5.0]),
    ]
    vectors_df = make_vectors_df(spark, invalid_rows + valid_rows, "float").withColumns(
        {"embedding": quantize("embedding", 4), "score": lit("x"), "id": lit("x")}
    )
    result_df = top_k(vectors_df.filter("vec_id < 6"), vectors_df)
    assert sorted(result_df.collect()) == [(0, 1, 6, 32), (0, 2, 7, 0), (0, 3, 8, -8)]
    assert (
        top_k(vectors_df.limit(0), vectors_df).collect()
        == top_k(vectors_df, vectors_df.limit(0)).collect()
        == []
    )
