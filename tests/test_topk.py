"""The per-partition top-k gives exactly the ranking of all scores."""

import numpy as np
import pyarrow as pa
import pytest

from larder.operators import search as sx
from larder.operators import topk
from larder.session import read_table
from tests.compare import assert_same_rows, rows_of_spark

COLS = ["request_id", "rank", "doc_key", "score_micros"]


@pytest.mark.parametrize("where", ["sf001", "odd"])
@pytest.mark.parametrize("k", [1, 3, 10])
@pytest.mark.parametrize("dense", [0, 50_000])
def test_partition_top_k_equals_full_ranking(spark, request, where, k, dense, monkeypatch):
    data = request.getfixturevalue(where)
    # Small chunks so that documents of one partition are scored in many pieces, densely
    # in small blocks or sparsely.
    monkeypatch.setattr(topk, "CHUNK_CONTRIBUTIONS", 5_000)
    monkeypatch.setattr(topk, "DENSE_CELLS", dense)
    monkeypatch.setattr(topk, "MIN_DENSE_DOCS", 1)
    index = sx.SearchIndex.from_documents(read_table(spark, data, "recipe_docs"))
    reqs = read_table(spark, data, "search_requests")
    fast = sx.search_top_k(index, reqs, k=k)
    full = sx.top_k(sx.score_requests(index, reqs, vectorized=False), k)
    assert_same_rows(rows_of_spark(fast, COLS), rows_of_spark(full, COLS))


def test_ties_break_on_doc_key(spark):
    # Made-up documents with identical text, so every score ties.
    docs = spark.createDataFrame([(f"00000:{i:012d}", i, "egg salad", ["egg"], None, "b") for i in range(30)],
                                 "doc_key string, id int, title string, ingredients array<string>, "
                                 "instructions string, batch_id string")
    reqs = spark.createDataFrame([(1, 1, None, ["egg"], "salad", None, None)],
                                 "request_id long, chat_id long, requested_at timestamp, groceries array<string>, "
                                 "meal_type string, prep_time string, diet string")
    got = sx.search_top_k(sx.SearchIndex.from_documents(docs), reqs, k=4).orderBy("rank").collect()
    assert [r.doc_key for r in got] == [f"00000:{i:012d}" for i in range(4)]


@pytest.mark.parametrize("where", ["sf0001", "odd"])
@pytest.mark.parametrize("dense", [0, 5_000])
def test_vectorised_pairs_equal_joined_pairs(spark, request, where, dense, monkeypatch):
    data = request.getfixturevalue(where)
    monkeypatch.setattr(topk, "CHUNK_CONTRIBUTIONS", 5_000)
    monkeypatch.setattr(topk, "DENSE_CELLS", dense)
    monkeypatch.setattr(topk, "MIN_DENSE_DOCS", 1)
    index = sx.SearchIndex.from_documents(read_table(spark, data, "recipe_docs"))
    reqs = read_table(spark, data, "search_requests")
    cols = ["request_id", "doc_key", "score_micros"]
    assert_same_rows(rows_of_spark(sx.score_requests(index, reqs), cols),
                     rows_of_spark(sx.score_requests(index, reqs, vectorized=False), cols))
    cols = ["request_id", "clause_no", "doc_key", "score_micros"]
    assert_same_rows(rows_of_spark(sx.match_field(index, reqs), cols),
                     rows_of_spark(sx.match_field(index, reqs, vectorized=False), cols))


def _made_up(spark):
    # Made-up documents and requests with nulls, empty lists and clauses without tokens.
    docs = spark.createDataFrame([
        ("00000:000000000001", 1, "Quick breakfast omelette", ["egg", "milk", "olive oil"], "Whisk."),
        ("00000:000000000002", 2, "Tomato salad", ["tomato", "olive oil"], None),
        ("00000:000000000003", 3, None, ["flour", None, "egg", "egg yolk"], "Bake."),
        ("00000:000000000004", 4, "Breakfast tea", None, None),
        ("00000:000000000005", 5, "", [], ""),
    ], "doc_key string, id int, title string, ingredients array<string>, instructions string")
    reqs = spark.createDataFrame([
        (1, 1, None, ["egg", "milk"], "breakfast", None, None),
        (2, 1, None, ["eggs"], "snack", None, None),
        (3, 2, None, [",", " ", None], None, None, None),
        (4, 2, None, None, "!!", None, None),
        (5, 3, None, [], "breakfast", None, None),
        (6, 3, None, ["egg", "egg"], "lunch", None, None),
    ], "request_id long, chat_id long, requested_at timestamp, groceries array<string>, meal_type string, "
       "prep_time string, diet string")
    return sx.SearchIndex.from_documents(docs), reqs


def test_made_up_requests_without_tokens(spark):
    index, reqs = _made_up(spark)
    cols = ["request_id", "doc_key", "score_micros"]
    fast = rows_of_spark(sx.score_requests(index, reqs), cols)
    assert_same_rows(fast, rows_of_spark(sx.score_requests(index, reqs, vectorized=False), cols))
    assert {r[0] for r in fast} == {1, 5, 6}
    zero = {r.request_id for r in sx.zero_result_requests(index, reqs).collect()}
    assert zero == {2, 3, 4}
    answers = {r.request_id: r for r in sx.answer_requests(index, reqs).collect()}
    assert answers[2].doc_key is None and answers[2].reply.startswith("Sorry, no recipes found")
    assert answers[1].doc_key == "00000:000000000001"
    assert answers[1].reply == ("Best match: Quick breakfast omelette\nIngredients: ['egg', 'milk', 'olive oil']\n"
                                "Instructions: Whisk.")


def test_no_requests(spark):
    index, reqs = _made_up(spark)
    none = reqs.where("request_id < 0")
    assert sx.search_top_k(index, none).count() == 0
    assert sx.score_requests(index, none).count() == 0
    assert sx.match_field(index, none).count() == 0
    assert sx.answer_requests(index, none).count() == 0


@pytest.mark.parametrize("k", [1, 4, None])
@pytest.mark.parametrize("largest", [3, 2 ** 29])
def test_blocks_equal_brute_force(k, largest, monkeypatch):
    # Made-up weights: many ties, hits of weight 0 and sums beyond 32 bits, over several tiles.
    monkeypatch.setattr(topk, "TILE_DOCS", 64)
    rng = np.random.default_rng(5)
    weights = np.where(rng.random((300, 40)) < np.linspace(0.01, 0.6, 40), rng.integers(largest == 3, 4, (300, 40)) * (largest // 3), -1)
    times = np.where(rng.random((50, 40)) < 0.1, rng.integers(1, 4, (50, 40)), 0)
    docs = pa.table({"terms": [np.flatnonzero(row >= 0) for row in weights], "weights": [row[row >= 0] for row in weights]})
    asked = pa.table({"terms": [np.flatnonzero(row) for row in times], "times": [row[row > 0] for row in times]})
    hits = (times > 0).astype(int) @ (weights >= 0).T.astype(int)
    scores = times @ np.maximum(weights, 0).T
    got = topk.score_block(docs, asked, k)
    if k is None:
        assert got.tolist() == (hits > 0).sum(1).tolist()
        return
    want = [(r, d, scores[r, d]) for r in range(50) for d in sorted(np.flatnonzero(hits[r]), key=lambda d: (-scores[r, d], d))[:k]]
    assert list(zip(*(column.tolist() for column in got))) == want


def test_matches_are_counted_without_scoring_pairs():
    # Made-up documents: one term in every other one, one in a single one, and one in none.
    docs = pa.table({"terms": pa.array([[7] * (row % 2) + [9] * (row == 640) for row in range(1001)], pa.list_(pa.int64()))})
    asked = pa.table({"terms": pa.array([[7], [9], [7, 9], [8], [], None], pa.list_(pa.int64()))})
    assert topk.count_block(docs, asked).tolist() == [500, 1, 501, 0, 0, 0]
