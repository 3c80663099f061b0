"""Expected-result SQL (DuckDB dialect) for the topic and chat-message jobs that SQL can
state exactly, over tables registered as views under their own names."""

SCAN_TOPIC_SQL = """
SELECT DISTINCT "partition", "offset", ts, "key", "value" FROM recipe_topic"""

AUDIT_TOPIC_SQL = """
SELECT count(*)::BIGINT AS n_messages, count(*) = 0 AS empty
FROM (SELECT DISTINCT "partition", "offset" FROM recipe_topic)"""

# A command is '/' directly followed by letters, digits or '_'; the name is that run.
CLASSIFY_UPDATES_SQL = """
WITH m AS (SELECT DISTINCT msg_id, chat_id, "text" FROM chat_updates),
c AS (SELECT msg_id, chat_id, "text", lower(regexp_extract("text", '^/([\\p{L}\\p{Nd}_]+)', 1)) AS name FROM m)
SELECT msg_id, chat_id,
       CASE WHEN "text" IS NULL THEN 'none'
            WHEN name = 'start' THEN 'start'
            WHEN name = 'cancel' THEN 'cancel'
            WHEN name <> '' THEN 'command'
            ELSE 'text' END AS kind
FROM c"""
