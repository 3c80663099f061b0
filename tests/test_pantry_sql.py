"""Pantry matching jobs agree with their expected-result SQL."""

import pytest

from larder.plans import search_jobs as sj
from larder.plans import search_sql as q
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (sj.match_pantry, q.MATCH_PANTRY_SQL, ["request_id", "doc_key", "id", "n_matched", "missing", "n_missing"]),
    (sj.cookable_recipes, q.COOKABLE_RECIPES_SQL, ["request_id", "doc_key", "id", "n_matched"]),
    (sj.pantry_best_match, q.PANTRY_BEST_MATCH_SQL, ["request_id", "doc_key", "id", "n_matched", "missing", "card"]),
]


@pytest.mark.parametrize("job,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf0001", "odd"])
def test_job_matches_sql(spark, request, where, job, sql, cols):
    data_dir = request.getfixturevalue(where)
    got = rows_of_spark(job(spark, data_dir), cols)
    want = rows_of_duck(duck(data_dir), sql, cols)
    assert_same_rows(got, want)
