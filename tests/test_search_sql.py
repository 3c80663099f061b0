"""Search and index jobs agree with their expected-result SQL on real tables."""

import pytest

from larder.plans import search_jobs as sj
from larder.plans import search_sql as q
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (sj.tokenize_docs, q.TOKENIZE_DOCS_SQL, ["doc_key", "field", "tokens"]),
    (sj.build_postings, q.BUILD_POSTINGS_SQL, ["doc_key", "field", "term", "tf", "dl", "batch_id"]),
    (sj.corpus_stats, q.CORPUS_STATS_SQL, ["field", "term", "df", "n_docs", "avgdl"]),
    (sj.score_requests, q.SCORE_REQUESTS_SQL, ["request_id", "doc_key", "score_micros"]),
    (sj.match_field, q.MATCH_FIELD_SQL, ["request_id", "clause_no", "doc_key", "score_micros"]),
    (sj.search_top_k, q.SEARCH_TOP_K_SQL, ["request_id", "rank", "doc_key", "score_micros"]),
    (sj.attach_documents, q.ATTACH_DOCUMENTS_SQL,
     ["request_id", "rank", "doc_key", "score_micros", "id", "title", "ingredients", "instructions"]),
    (sj.count_matches, q.COUNT_MATCHES_SQL, ["request_id", "n_hits"]),
    (sj.zero_result_requests, q.ZERO_RESULT_REQUESTS_SQL, ["request_id", "chat_id", "meal_type", "groceries"]),
    (sj.answer_requests, q.ANSWER_REQUESTS_SQL, ["request_id", "doc_key", "id", "score_micros", "reply"]),
    (sj.best_match_missing, q.BEST_MATCH_MISSING_SQL, ["request_id", "doc_key", "n_matched", "missing", "card"]),
    (sj.count_index, q.COUNT_INDEX_SQL, ["n_docs"]),
    (sj.preview_index, q.PREVIEW_INDEX_SQL, ["doc_key", "id", "title", "ingredients", "instructions", "batch_id"]),
    (sj.duplicate_recipes, q.DUPLICATE_RECIPES_SQL, ["id", "n_docs", "n_versions", "first_doc_key"]),
    (sj.dedupe_index, q.DEDUPE_INDEX_SQL,
     ["doc_key", "id", "title", "ingredients", "instructions", "batch_id", "n_copies"]),
    (sj.normalize_ingredients, q.NORMALIZE_INGREDIENTS_SQL, ["doc_key", "items"]),
    (sj.ingredient_counts, q.INGREDIENT_COUNTS_SQL, ["ingredient", "n_docs"]),
    (sj.index_batches, q.INDEX_BATCHES_SQL, ["batch_id", "n_docs", "n_ids", "n_postings"]),
]


@pytest.mark.parametrize("job,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_job_matches_sql(spark, request, where, job, sql, cols):
    data_dir = request.getfixturevalue(where)
    got = rows_of_spark(job(spark, data_dir), cols)
    want = rows_of_duck(duck(data_dir), sql, cols)
    assert_same_rows(got, want)
