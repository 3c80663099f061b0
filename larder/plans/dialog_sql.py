"""Expected-result SQL (DuckDB dialect) for dialog assembly: a recursive query that steps
every chat's dialog state machine one message at a time, in (ts, msg_id) order.

State per step: st is -1 when idle, else the number of answers given; g, meal and prep
hold the answers so far; sid and last_id the dialog's start and latest message. A step
that ends a dialog records it in done_* (diet answer) or cancel_* (cancel command).
"""

from larder.plans.search_sql import BEST_CTE, CLAUSE_CTES, INDEX_CTES, REPLY_EXPR, STRIP_MACRO

_STEPS = r"""
WITH RECURSIVE
m AS (SELECT DISTINCT msg_id, chat_id, ts, "text" FROM chat_updates),
named AS (SELECT *, lower(regexp_extract("text", '^/([\p{L}\p{Nd}_]+)', 1)) AS name FROM m),
kinds AS (
    SELECT *, CASE WHEN "text" IS NULL THEN 'none' WHEN name = 'start' THEN 'start'
                   WHEN name = 'cancel' THEN 'cancel' WHEN name <> '' THEN 'command' ELSE 'text' END AS kind
    FROM named
),
ev AS (
    SELECT chat_id, msg_id, ts, "text", kind,
           row_number() OVER (PARTITION BY chat_id ORDER BY ts, msg_id) AS n
    FROM kinds WHERE kind IN ('start', 'cancel', 'text')
),
run(chat_id, n, st, g, meal, prep, sid, last_id, done_id, done_ts, diet, done_sid, cancel_id, cancel_sid, cancel_n) AS (
    SELECT DISTINCT chat_id, 0::BIGINT, -1, NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR, NULL::BIGINT, NULL::BIGINT,
           NULL::BIGINT, NULL::TIMESTAMPTZ, NULL::VARCHAR, NULL::BIGINT, NULL::BIGINT, NULL::BIGINT, NULL::INTEGER
    FROM ev
    UNION ALL
    SELECT chat_id, n, ns,
           CASE WHEN st = 0 AND kind = 'text' THEN "text" WHEN st > 0 AND kind <> 'cancel' THEN g END,
           CASE WHEN st = 1 AND kind = 'text' THEN "text" WHEN st > 1 AND kind <> 'cancel' THEN meal END,
           CASE WHEN st = 2 AND kind = 'text' THEN "text" WHEN st > 2 AND kind <> 'cancel' THEN prep END,
           CASE WHEN st < 0 AND kind = 'start' THEN msg_id WHEN ns >= 0 THEN sid END,
           CASE WHEN st < 0 AND kind = 'start' THEN msg_id WHEN ns >= 0 AND kind = 'text' THEN msg_id
                WHEN ns >= 0 THEN last_id END,
           CASE WHEN st = 3 AND kind = 'text' THEN msg_id END,
           CASE WHEN st = 3 AND kind = 'text' THEN ts END,
           CASE WHEN st = 3 AND kind = 'text' THEN "text" END,
           CASE WHEN st = 3 AND kind = 'text' THEN sid END,
           CASE WHEN st >= 0 AND kind = 'cancel' THEN msg_id END,
           CASE WHEN st >= 0 AND kind = 'cancel' THEN sid END,
           CASE WHEN st >= 0 AND kind = 'cancel' THEN st END
    FROM (
        SELECT r.chat_id, e.n, r.st, r.g, r.meal, r.prep, r.sid, r.last_id, e.kind, e."text", e.msg_id, e.ts,
               CASE WHEN r.st < 0 THEN (CASE WHEN e.kind = 'start' THEN 0 ELSE -1 END)
                    WHEN e.kind = 'cancel' THEN -1
                    WHEN e.kind = 'start' THEN r.st
                    WHEN r.st = 3 THEN -1
                    ELSE r.st + 1 END AS ns
        FROM run r JOIN ev e ON e.chat_id = r.chat_id AND e.n = r.n + 1
    )
),
final AS (SELECT * FROM run QUALIFY n = max(n) OVER (PARTITION BY chat_id))"""

ASSEMBLE_REQUESTS_SQL = STRIP_MACRO + _STEPS + """
SELECT done_id AS request_id, chat_id, done_ts AS completed_at,
       list_transform(string_split(g, ','), lambda x: strip_ws(x)) AS groceries,
       meal AS meal_type, prep AS prep_time, diet
FROM run WHERE done_id IS NOT NULL"""

DIALOG_OUTCOMES_SQL = _STEPS + """
SELECT chat_id, done_sid AS start_msg_id, 'completed' AS outcome, done_id AS end_msg_id, 4 AS n_answers
FROM run WHERE done_id IS NOT NULL
UNION ALL
SELECT chat_id, cancel_sid, 'cancelled', cancel_id, cancel_n FROM run WHERE cancel_id IS NOT NULL
UNION ALL
SELECT chat_id, sid, 'open', NULL, st FROM final WHERE st >= 0"""

OPEN_DIALOGS_SQL = STRIP_MACRO + _STEPS + """
SELECT chat_id, ['groceries', 'meal_type', 'prep_time', 'diet'][st + 1] AS state, sid AS start_msg_id,
       CASE WHEN g IS NOT NULL THEN list_transform(string_split(g, ','), lambda x: strip_ws(x)) END AS groceries,
       meal AS meal_type, prep AS prep_time, last_id AS last_msg_id
FROM final WHERE st >= 0"""

CHAT_REPLIES_SQL = STRIP_MACRO + _STEPS + """,
search_requests AS (
    SELECT done_id AS request_id, chat_id, list_transform(string_split(g, ','), lambda x: strip_ws(x)) AS groceries,
           meal AS meal_type
    FROM run WHERE done_id IS NOT NULL
),""" + INDEX_CTES + CLAUSE_CTES + BEST_CTE + """
SELECT request_id, chat_id, doc_key,""" + REPLY_EXPR + """
FROM best"""
