"""Expected-result SQL (DuckDB dialect) stating what the search and index jobs return.

Each constant is a complete query over tables registered as views under their own
names (recipe_docs, search_requests). The test suite runs them in DuckDB and compares
the jobs' results with them row for row.
"""

# Search tokens, as in larder.functions.text.TOKEN_PATTERN.
_TOKEN = r"[\p{L}\p{M}\p{Nd}_]+(?:[''’][\p{L}\p{M}\p{Nd}_]+)*"

# Unicode White_Space and U+001C..U+001F, listed because RE2 has no White_Space class.
_WS = r"[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

STRIP_MACRO = f"""
CREATE OR REPLACE MACRO strip_ws(x) AS regexp_replace(x, '^{_WS}+|{_WS}+$', '', 'g');
CREATE OR REPLACE MACRO norm_items(xs) AS list_sort(list_distinct(list_transform(
    list_filter(coalesce(xs, []::VARCHAR[]), lambda x: x IS NOT NULL), lambda x: lower(strip_ws(x)))));
CREATE OR REPLACE MACRO py_list(xs) AS CASE WHEN xs IS NULL THEN 'None' ELSE
    '[' || array_to_string(list_transform(xs, lambda x: coalesce('''' || x || '''', 'None')), ', ') || ']' END;
"""

TOKENS_CTE = f"""
tok AS (
    SELECT doc_key, 'title' AS field, regexp_extract_all(lower(title), '{_TOKEN}') AS tokens
    FROM recipe_docs WHERE title IS NOT NULL
    UNION ALL
    SELECT doc_key, 'ingredients', regexp_extract_all(lower(array_to_string(
        list_filter(ingredients, lambda x: x IS NOT NULL), ' ')), '{_TOKEN}')
    FROM recipe_docs WHERE ingredients IS NOT NULL
    UNION ALL
    SELECT doc_key, 'instructions', regexp_extract_all(lower(instructions), '{_TOKEN}')
    FROM recipe_docs WHERE instructions IS NOT NULL
)"""

INDEX_CTES = TOKENS_CTE + """,
fstats AS (
    SELECT field, count(*) AS n_docs, sum(len(tokens))::DOUBLE / count(*) AS avgdl
    FROM tok WHERE len(tokens) > 0 GROUP BY field
),
post AS (
    SELECT doc_key, field, term, count(*)::INTEGER AS tf, dl::INTEGER AS dl
    FROM (SELECT doc_key, field, len(tokens) AS dl, unnest(tokens) AS term FROM tok)
    GROUP BY doc_key, field, term, dl
),
dfs AS (SELECT field, term, count(*) AS df FROM post GROUP BY field, term)"""

CLAUSE_CTES = f""",
clauses AS (
    SELECT request_id, 0 AS clause_no, 'title' AS field, meal_type AS text FROM search_requests
    UNION ALL
    SELECT request_id, i AS clause_no, 'ingredients' AS field, groceries[i] AS text
    FROM (SELECT request_id, groceries, unnest(generate_series(1, len(groceries))) AS i FROM search_requests)
),
cterms AS (
    SELECT request_id, clause_no, field, term, count(*) AS qtf
    FROM (SELECT request_id, clause_no, field, unnest(regexp_extract_all(lower(text), '{_TOKEN}')) AS term
          FROM clauses WHERE text IS NOT NULL)
    GROUP BY ALL
),
weights AS (
    SELECT p.doc_key, p.field, p.term,
           round(1e6::DOUBLE * 2.2::DOUBLE * ln(1.0::DOUBLE + (s.n_docs - d.df + 0.5::DOUBLE) / (d.df + 0.5::DOUBLE))
                 * p.tf / (p.tf + 1.2::DOUBLE * (0.25::DOUBLE + 0.75::DOUBLE * p.dl / s.avgdl)))::BIGINT AS w
    FROM post p JOIN dfs d USING (field, term) JOIN fstats s USING (field)
),
clause_scores AS (
    SELECT c.request_id, c.clause_no, w.doc_key, sum(c.qtf * w.w)::BIGINT AS score_micros
    FROM cterms c JOIN weights w USING (field, term) GROUP BY ALL
),
scores AS (
    SELECT request_id, doc_key, sum(score_micros)::BIGINT AS score_micros FROM clause_scores GROUP BY ALL
),
ranked AS (
    SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY score_micros DESC, doc_key))::INTEGER AS rank,
           doc_key, score_micros FROM scores
)"""

_WITH = "WITH " + INDEX_CTES + CLAUSE_CTES

TOKENIZE_DOCS_SQL = "WITH " + TOKENS_CTE + "\nSELECT doc_key, field, tokens FROM tok"

BUILD_POSTINGS_SQL = ("WITH " + INDEX_CTES +
                      "\nSELECT p.doc_key, p.field, p.term, p.tf, p.dl, r.batch_id FROM post p JOIN recipe_docs r USING (doc_key)")

CORPUS_STATS_SQL = "WITH " + INDEX_CTES + "\nSELECT field, term, df, n_docs, avgdl FROM dfs JOIN fstats USING (field)"

SCORE_REQUESTS_SQL = _WITH + "\nSELECT request_id, doc_key, score_micros FROM scores"

MATCH_FIELD_SQL = _WITH + "\nSELECT request_id, clause_no::INTEGER AS clause_no, doc_key, score_micros FROM clause_scores"

SEARCH_TOP_K_SQL = _WITH + "\nSELECT request_id, rank, doc_key, score_micros FROM ranked WHERE rank <= 10"

ATTACH_DOCUMENTS_SQL = _WITH + """
SELECT q.request_id, k.rank, k.doc_key, k.score_micros, d.id, d.title, d.ingredients, d.instructions
FROM search_requests q
LEFT JOIN (SELECT * FROM ranked WHERE rank <= 10) k USING (request_id)
LEFT JOIN recipe_docs d ON d.doc_key = k.doc_key"""

COUNT_MATCHES_SQL = _WITH + """
SELECT q.request_id, coalesce(n.n_hits, 0)::BIGINT AS n_hits
FROM search_requests q LEFT JOIN (SELECT request_id, count(*) AS n_hits FROM scores GROUP BY ALL) n USING (request_id)"""

ZERO_RESULT_REQUESTS_SQL = _WITH + """
SELECT request_id, chat_id, meal_type, groceries FROM search_requests
WHERE request_id NOT IN (SELECT request_id FROM scores)"""

BEST_CTE = """,
best AS (
    SELECT q.request_id, q.chat_id, q.groceries, k.doc_key, k.score_micros, d.id, d.title, d.ingredients,
           d.instructions
    FROM search_requests q
    LEFT JOIN (SELECT * FROM ranked WHERE rank = 1) k USING (request_id)
    LEFT JOIN recipe_docs d ON d.doc_key = k.doc_key
)"""

REPLY_EXPR = """
       CASE WHEN doc_key IS NULL THEN 'Sorry, no recipes found for your criteria. Try different groceries or meal type.'
            ELSE 'Best match: ' || coalesce(title, 'None') || chr(10) || 'Ingredients: ' || py_list(ingredients)
                 || chr(10) || 'Instructions: ' || coalesce(instructions, 'None') END AS reply"""

_BEST = _WITH + BEST_CTE

ANSWER_REQUESTS_SQL = _BEST + """
SELECT request_id, doc_key, id, score_micros,""" + REPLY_EXPR + """
FROM best"""

BEST_MATCH_MISSING_SQL = _BEST + """,
cmp AS (
    SELECT *, norm_items(groceries) AS have, norm_items(ingredients) AS need FROM best
),
cmp2 AS (
    SELECT *, list_sort(list_filter(need, lambda x: NOT list_contains(have, x))) AS miss FROM cmp
)
SELECT request_id, doc_key,
       CASE WHEN doc_key IS NULL THEN NULL ELSE len(list_filter(need, lambda x: list_contains(have, x)))::INTEGER END AS n_matched,
       CASE WHEN doc_key IS NULL THEN NULL ELSE miss END AS missing,
       CASE WHEN doc_key IS NULL THEN NULL ELSE
           coalesce(title, 'None') || chr(10) || 'Ingredients: ' || py_list(ingredients) || chr(10) || 'Instructions: '
           || coalesce(instructions, 'None')
           || CASE WHEN len(miss) > 0 THEN chr(10) || 'Missing ingredients: ' || array_to_string(miss, ', ') ELSE '' END
       END AS card
FROM cmp2"""

COUNT_INDEX_SQL = "SELECT count(*)::BIGINT AS n_docs FROM recipe_docs"

PREVIEW_INDEX_SQL = "SELECT * FROM recipe_docs ORDER BY doc_key LIMIT 5"

DUPLICATE_RECIPES_SQL = """
SELECT id, count(*)::BIGINT AS n_docs,
       count(DISTINCT {'t': title, 'g': ingredients, 'i': instructions})::BIGINT AS n_versions,
       min(doc_key) AS first_doc_key
FROM recipe_docs GROUP BY id HAVING count(*) >= 2"""

DEDUPE_INDEX_SQL = """
SELECT min(doc_key) AS doc_key, id, title, ingredients, instructions, arg_min(batch_id, doc_key) AS batch_id,
       count(*)::BIGINT AS n_copies
FROM recipe_docs GROUP BY id, title, ingredients, instructions"""

NORMALIZE_INGREDIENTS_SQL = "SELECT doc_key, norm_items(ingredients) AS items FROM recipe_docs"

INGREDIENT_COUNTS_SQL = """
SELECT ingredient, count(*)::BIGINT AS n_docs
FROM (SELECT unnest(norm_items(ingredients)) AS ingredient FROM recipe_docs) GROUP BY ingredient"""

_PAIRS = """
WITH h AS (SELECT request_id, norm_items(groceries) AS have FROM search_requests),
n AS (SELECT doc_key, id, title, ingredients, instructions, norm_items(ingredients) AS need FROM recipe_docs),
pairs AS (
    SELECT h.request_id, n.doc_key, n.id, n.title, n.ingredients, n.instructions,
           len(list_filter(n.need, lambda x: list_contains(h.have, x)))::INTEGER AS n_matched,
           list_sort(list_filter(n.need, lambda x: NOT list_contains(h.have, x))) AS missing
    FROM h JOIN n ON len(list_filter(n.need, lambda x: list_contains(h.have, x))) > 0
)"""

MATCH_PANTRY_SQL = _PAIRS + """
SELECT request_id, doc_key, id, n_matched, missing, len(missing)::INTEGER AS n_missing FROM pairs"""

COOKABLE_RECIPES_SQL = _PAIRS + """
SELECT request_id, doc_key, id, n_matched FROM pairs WHERE len(missing) = 0"""

PANTRY_BEST_MATCH_SQL = _PAIRS + """,
best AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY n_matched DESC, len(missing), doc_key) AS r
                   FROM pairs) WHERE r = 1
)
SELECT q.request_id, b.doc_key, b.id, b.n_matched, b.missing,
       CASE WHEN b.doc_key IS NULL THEN NULL ELSE
           coalesce(b.title, 'None') || chr(10) || 'Ingredients: ' || py_list(b.ingredients) || chr(10)
           || 'Instructions: ' || coalesce(b.instructions, 'None')
           || CASE WHEN len(b.missing) > 0 THEN chr(10) || 'Missing ingredients: ' || array_to_string(b.missing, ', ')
                   ELSE '' END
       END AS card
FROM search_requests q LEFT JOIN best b USING (request_id)"""

INDEX_BATCHES_SQL = "WITH " + INDEX_CTES + """,
per_batch AS (
    SELECT batch_id, count(*)::BIGINT AS n_docs, count(DISTINCT id)::BIGINT AS n_ids FROM recipe_docs GROUP BY batch_id
),
post_batch AS (
    SELECT r.batch_id, count(*)::BIGINT AS n_postings FROM post p JOIN recipe_docs r USING (doc_key) GROUP BY r.batch_id
)
SELECT b.batch_id, b.n_docs, b.n_ids, coalesce(p.n_postings, 0)::BIGINT AS n_postings
FROM per_batch b LEFT JOIN post_batch p USING (batch_id)"""
