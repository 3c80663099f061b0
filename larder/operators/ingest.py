"""Ingest operators: decode, parse, validate, count and quarantine topic messages,
and turn upstream API responses into recipe messages.

Topic exports may hold the same message twice. Each operator parses or projects first
and removes repeated positions last, so the shuffle that removes them carries only the
narrow columns the result needs, never the raw message bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F, types as T

from larder.functions.jsonio import (decode_value, doc_key, encode_json, fraction_text, ingredient_names, json_elements,
                                     json_field_types, keep_fractions, parse_json)
from larder.operators.joins import has_at_most
from larder.schemas import RECIPE_FIELDS, RECIPE_SCHEMA

POSITION = ["partition", "offset"]


def unique_positions(df: DataFrame) -> DataFrame:
    """One row per (partition, offset); rows sharing a position are copies."""
    return df.dropDuplicates(POSITION)


def decode_topic(topic: DataFrame) -> DataFrame:
    """partition, offset, json: the message text, one row per position."""
    return unique_positions(topic.select(*POSITION, decode_value("value").alias("json")))


def parse_records(df: DataFrame, text: str = "json", schema: T.StructType = RECIPE_SCHEMA) -> DataFrame:
    """Parse a JSON text column into the record's fields (unknown keys dropped)."""
    def value(field: T.StructField):
        found = F.col("_rec")[field.name]
        if field.dataType == T.StringType():
            return fraction_text(found)
        return F.transform(found, fraction_text) if field.dataType == T.ArrayType(T.StringType()) else found

    return df.withColumn("_rec", parse_json(keep_fractions(F.col(text)), schema)).select(
        *[c for c in df.columns if c != text], *[value(f).alias(f.name) for f in schema.fields])


def parse_mapped(df: DataFrame, text: str = "json", schema: T.StructType = RECIPE_SCHEMA) -> DataFrame:
    """Like ``parse_records``, with the names of ingredients in place of ingredient objects."""
    named = df.withColumn("_names", ingredient_names(F.col(text)))
    return parse_records(named, text, schema).withColumn("ingredients", F.col("_names")).drop("_names")


def parse_topic(topic: DataFrame, schema: T.StructType = RECIPE_SCHEMA) -> DataFrame:
    """partition, offset and the parsed record fields, one row per position, unfiltered."""
    parsed = parse_records(topic.select(*POSITION, decode_value("value").alias("json")), "json", schema)
    return unique_positions(parsed)


def filter_valid(records: DataFrame, required=("id",)) -> DataFrame:
    """Keep records whose required fields are not null; nothing else is validated."""
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return records.where(cond)


def valid_records(topic: DataFrame, schema: T.StructType = RECIPE_SCHEMA, required=("id",)) -> DataFrame:
    """Parsed records that pass validation, one per position (the rows ingest keeps)."""
    parsed = parse_records(topic.select(*POSITION, decode_value("value").alias("json")), "json", schema)
    return unique_positions(filter_valid(parsed, required))


def to_documents(records: DataFrame, batch_id) -> DataFrame:
    """Index documents from valid records: doc_key from the position, plus the batch id."""
    bid = batch_id if not isinstance(batch_id, str) else F.lit(batch_id)
    fields = [c for c in records.columns if c not in POSITION]
    return records.select(doc_key().alias("doc_key"), *fields, bid.cast("string").alias("batch_id"))


def batch_documents(topic: DataFrame, batch_id, partitions: int, schema: T.StructType = RECIPE_SCHEMA,
                    required=("id",), parse=parse_records) -> DataFrame:
    """Index documents of one ingest batch, one per position, hash-partitioned by doc_key.

    ``parse(messages, "json", schema)`` turns message texts into records of ``schema``;
    those that lack a ``required`` field are dropped.

    doc_key encodes the position, so removing repeated positions and analysing the
    documents into postings (grouped by doc_key first) both run on this one layout
    without another shuffle.
    """
    parsed = parse(topic.select(*POSITION, decode_value("value").alias("json")), "json", schema)
    docs = to_documents(filter_valid(parsed, required), batch_id)
    return docs.repartition(partitions, "doc_key").dropDuplicates(["doc_key"])


def count_valid(topic: DataFrame) -> DataFrame:
    """n_valid: positions whose parsed id is not null (the ingest count)."""
    ids = topic.select(*POSITION, parse_json(decode_value("value"))["id"].alias("id"))
    return unique_positions(ids.where(F.col("id").isNotNull()).select(*POSITION)).agg(
        F.count(F.lit(1)).alias("n_valid"))


def count_batch(records: DataFrame) -> int:
    """Number of rows of a batch of valid records, the figure used to skip empty batches."""
    return records.count()


def rejected_messages(topic: DataFrame, schema: T.StructType = RECIPE_SCHEMA) -> DataFrame:
    """partition, offset, reason, json for every message ingest drops.

    reason is 'no_object' when the text does not begin with one complete JSON object
    (or the value is null), else 'no_id'.
    """
    decoded = topic.select(*POSITION, decode_value("value").alias("json"))
    dropped = decoded.where(parse_json("json", schema)["id"].isNull())
    is_object = F.from_json("json", T.MapType(T.StringType(), T.StringType())).isNotNull()
    out = dropped.select(*POSITION, F.when(is_object, F.lit("no_id")).otherwise(F.lit("no_object")).alias("reason"),
                         "json")
    return unique_positions(out)


def audit_topic(topic: DataFrame) -> DataFrame:
    """n_messages (distinct positions, null values included) and whether the topic is empty."""
    n = topic.select(*POSITION).distinct().agg(F.count(F.lit(1)).alias("n_messages"))
    return n.select("n_messages", (F.col("n_messages") == 0).alias("empty"))


def approx_distinct_ids(topic: DataFrame, rsd: float = 0.01) -> DataFrame:
    """approx_ids: HyperLogLog++ estimate of distinct valid ids; n_valid: exact valid positions.

    The parse keeps only (position, id) of valid messages; one shuffle removes repeated
    positions, and a single map-side-combined aggregate gives both figures (copies of a
    message would not change the estimate anyway).
    """
    ids = topic.select(*POSITION, parse_json(decode_value("value"))["id"].alias("id")).where(F.col("id").isNotNull())
    return unique_positions(ids).agg(F.approx_count_distinct("id", rsd).alias("approx_ids"),
                                     F.count(F.lit(1)).alias("n_valid"))


# Upstream API envelopes

def unnest_response(responses: DataFrame, key: str = "recipes") -> DataFrame:
    """run_id, pos, payload: one row per element of the envelope's array, as JSON text.

    A body that is null, not one valid JSON object from start to end, or whose array is
    absent or null yields no rows. Repeated identical response rows count once.
    """
    once = responses.select("run_id", "body").dropDuplicates(["run_id"])
    return once.select("run_id", F.posexplode(json_elements(F.col("body"), key)).alias("pos", "payload"))


def live_messages(calls: DataFrame, responses: DataFrame, key: str = "recipes") -> DataFrame:
    """run_id, pos, value for calls that got a 2xx response with a non-empty recipe array."""
    ok = responses.where(F.col("status").between(200, 299)).select("run_id", "status", "body").dropDuplicates(["run_id"])
    items = unnest_response(ok, key).withColumnRenamed("payload", "value")
    return items.join(calls.select("run_id"), "run_id", "left_semi")


def fetch_report(calls: DataFrame, responses: DataFrame, key: str = "recipes") -> DataFrame:
    """Per week (from Monday 00:00 UTC) of scheduled calls: how many delivered recipes, how many did not and why.

    ``n_live`` calls have a 2xx response with recipes; ``n_silent`` have no response or no
    status, ``n_failed`` another status and ``n_empty`` no recipes. ``n_recipes`` counts the
    live calls' recipes and ``n_valid`` those with a valid id.
    """
    once = responses.select("run_id", "status", "body").dropDuplicates(["run_id"])
    read = once.select("run_id", "status", F.when(F.col("status").between(200, 299), json_elements(F.col("body"), key)).alias("recipes"))
    counted = read.select("run_id", "status", F.coalesce(F.array_size("recipes"), F.lit(0)).alias("n"), F.coalesce(F.array_size(
        F.filter("recipes", lambda recipe: parse_json(recipe)["id"].isNotNull())), F.lit(0)).alias("valid"))
    day = F.floor(F.unix_micros("scheduled_at") / 86_400_000_000).cast("int")
    monday = F.date_add(F.lit("1970-01-01").cast("date"), day - F.pmod(day + 3, F.lit(7)))
    ok = F.col("status").between(200, 299)
    return calls.select("run_id", monday.alias("week_start")).join(counted, "run_id", "left").groupBy("week_start").agg(
        F.count("*").alias("n_calls"), F.count_if(F.col("n") > 0).alias("n_live"), F.count_if(F.col("status").isNull()).alias("n_silent"),
        F.count_if(~ok).alias("n_failed"), F.count_if(ok & (F.col("n") == 0)).alias("n_empty"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_recipes"), F.coalesce(F.sum("valid"), F.lit(0)).alias("n_valid"))


def topic_fields(topic: DataFrame) -> DataFrame:
    """field, json_type, n_messages: which fields the messages carry, and with which types of value."""
    types = topic.select(*POSITION, json_field_types(decode_value("value")).alias("fields"))
    return (unique_positions(types.where(F.size("fields") > 0)).select(F.inline("fields"))
            .groupBy("field", "json_type").agg(F.count("*").alias("n_messages")))


def timed_documents(topic: DataFrame, batch_id: str) -> DataFrame:
    """Documents of the valid messages with their time ``ts``; a message read twice gives two rows."""
    messages = parse_records(topic.select(*POSITION, "ts", decode_value("value").alias("json")), "json")
    return to_documents(filter_valid(messages), batch_id)


def newest_versions(docs: DataFrame, topic: DataFrame, batch_id: str) -> DataFrame:
    """One document per recipe id: the newest of stored documents ``docs`` and valid topic messages.

    Messages are newer than stored documents; among messages the latest time counts, then the
    largest doc_key, among stored documents the largest doc_key. A recipe with very many
    versions is reduced before the shuffle.
    """
    new = timed_documents(topic, batch_id).withColumnRenamed("ts", "_ts")
    every = docs.withColumn("_ts", F.lit(None).cast("timestamp")).unionByName(new)
    # Nulls come first, so a stored document is older than any message.
    newest = F.max_by(F.struct(*docs.columns), F.struct("_ts", "doc_key"))
    return every.groupBy(F.col("id").alias("_id")).agg(newest.alias("newest")).select("newest.*")


MAX_SEED_ROWS = 10_000


def fallback_if_empty(calls: DataFrame, live: DataFrame, seed: DataFrame, order_by: str = "fallback_no") -> DataFrame:
    """run_id, pos, fallback, value: live messages, or the seed records for calls with none.

    A call is all live or all fallback: each call that yielded nothing gets every seed
    record. The seed is broadcast if it has at most ``MAX_SEED_ROWS`` rows.
    """
    small = F.broadcast if has_at_most(seed, MAX_SEED_ROWS) else (lambda df: df)
    seed_msgs = seed.select(F.row_number().over(_seed_window(order_by)).alias("_n"),
                            encode_json(RECIPE_FIELDS, keep_nulls=True).alias("value"))
    empty_calls = calls.select("run_id").join(live.select("run_id").distinct(), "run_id", "left_anti")
    fallback = empty_calls.crossJoin(small(seed_msgs)).select(
        "run_id", (F.col("_n") - 1).cast("int").alias("pos"), F.lit(True).alias("fallback"), "value")
    return live.select("run_id", "pos", F.lit(False).alias("fallback"), "value").unionByName(fallback)


def _seed_window(order_by):
    return Window.orderBy(order_by)


def clock_skew(topic: DataFrame, slice_offsets: int = 1_000_000) -> DataFrame:
    """partition, n_messages, n_late, max_back_s: messages with an earlier time than the one before them.

    A partition is compared in slices of ``slice_offsets`` offsets, in as many tasks; the ends
    of neighbouring slices are then compared with each other.
    """
    sliced = unique_positions(topic.select(*POSITION, "ts")).withColumn("slice", F.floor(F.col("offset") / slice_offsets))
    micros = F.unix_micros("ts")
    back = F.lag(micros).over(Window.partitionBy("partition", "slice").orderBy("offset")) - micros
    slices = sliced.withColumn("back", back).groupBy("partition", "slice").agg(
        F.count("*").alias("n"), F.count_if(F.col("back") > 0).alias("late"), F.max("back").alias("back"),
        F.min_by(micros, "offset").alias("first"), F.max_by(micros, "offset").alias("last"))
    # One row per slice from here on.
    step = F.lag("last").over(Window.partitionBy("partition").orderBy("slice")) - F.col("first")
    most = F.max(F.greatest("back", "step"))
    return slices.withColumn("step", step).groupBy("partition").agg(
        F.sum("n").alias("n_messages"), (F.sum("late") + F.count_if(F.col("step") > 0)).alias("n_late"),
        F.when(most > 0, most / 1_000_000).alias("max_back_s"))
