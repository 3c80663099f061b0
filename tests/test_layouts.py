"""Reports on raw messages and responses, ingest in other layouts, and upkeep of the index, against plain Python."""

import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from larder.operators import ingest as ig
from larder.plans import ingest_jobs
from larder.schemas import SERVING_SCHEMA, TOPIC_SCHEMA
from larder.session import read_table
from tests.compare import assert_same_rows, rows_of_spark
from tests.test_ingest import positions

DOC_COLS = ["doc_key", "id", "title", "ingredients", "instructions", "batch_id"]


def topic_of(spark, *values):
    return spark.createDataFrame([(0, i, None, None, bytearray(v.encode())) for i, v in enumerate(values)], TOPIC_SCHEMA)


def test_numbers_keep_their_text(spark):
    # Made-up messages with numbers where texts are expected.
    long = "1.50 \\n\\\" it's " * 20_000
    topic = topic_of(spark, '{"id":1,"title":1e3,"ingredients":[1.50,{"a": 2.0,"b":"3.10"},"4.0"],"instructions":-0.10}',
                     "{'id':2,'title':'a \"1.20','ingredients':[2.10]} 7.0", f'{{"id":3,"title":"{long}","instructions":1.10}}')
    got = {r.id: r for r in ig.parse_topic(topic).collect()}
    assert (got[1].title, got[1].instructions) == ("1e3", "-0.10")
    assert got[1].ingredients == ["1.50", '{"a":2.0,"b":"3.10"}', "4.0"]
    assert (got[2].title, got[2].ingredients) == ('a "1.20', ["2.10"])
    assert got[3].title == json.loads(f'"{long}"') and got[3].instructions == "1.10"


def test_only_whole_json_bodies_have_recipes(spark):
    # Made-up response bodies.
    good = '{"recipes":[{"id":1,"x":"é\\"\'"},"abc",null,"1",[1,"x"],true]}'
    bad = ["{'recipes':[1]}", *(good + tail for tail in (" junk", "}", "]", "," + good, ',"x":1')), good[:-1], "[1]", "null", "",
           '{"recipes":"x"}', '{"recipes":{"a":1}}', '{"recipes":null}', "{}", None]
    responses = spark.createDataFrame(list(enumerate([good, f" {good}\n", '{"recipes":[]}', *bad])), "run_id long, body string")
    got = sorted((r.run_id, r.pos, json.dumps(json.loads(r.payload))) for r in ig.unnest_response(responses).collect())
    assert got == [(run, i, json.dumps(x)) for run in (0, 1) for i, x in enumerate(json.loads(good)["recipes"])]


def json_type(value, inner=False):
    if isinstance(value, list):
        return "array" if inner else f"array<{','.join(sorted({json_type(x, True) for x in value}))}>"
    return {str: "string", bool: "boolean", type(None): "null", dict: "object", int: "integer", float: "number"}[type(value)]


@pytest.mark.parametrize("where", ["sf0001", "odd"])
def test_topic_fields_match_python(spark, request, where):
    data = request.getfixturevalue(where)
    want, lenient = Counter(), []
    for position, value in positions(os.path.join(data, "recipe_topic.parquet")).items():
        text = (value or b"").decode("utf-8", errors="replace").lstrip()
        try:
            found, _ = json.JSONDecoder().raw_decode(text)
        except ValueError:
            lenient.append(position)  # single-quoted and broken ones: see the made-up message below
            continue
        if isinstance(found, dict):
            want.update((name, json_type(x)) for name, x in found.items())
    topic = read_table(spark, data, "recipe_topic")
    plain = topic.join(spark.createDataFrame(lenient, "partition int, offset long"), ["partition", "offset"], "left_anti")
    assert {(r.field, r.json_type): r.n_messages for r in ig.topic_fields(plain).collect()} == want
    assert ingest_jobs.topic_fields(spark, data).count() >= len(want)


def test_topic_fields_of_made_up_message(spark):
    topic = topic_of(spark, "{'a': 1e3, 'A': 12345678901234567890, 'a': ['x', 1, 2.5, [], {}, null, true]} 5", '{"b": []', "[1]", '{"b": [], "": "1"}')
    got = {(r.field, r.json_type): r.n_messages for r in ig.topic_fields(topic).collect()}
    assert got == {("a", "array<array,boolean,integer,null,number,object,string>"): 1, ("A", "integer"): 1, ("b", "array<>"): 1, ("", "string"): 1}


def test_ingredient_objects_become_names(spark):
    topic = topic_of(spark, '{"id":1,"ingredients":["a",{"name":"b"},{"name":3},{"Name":"c"},null,4]}',
                     "{'id':2,'ingredients':[],'extendedIngredients':[{'name':' Egg '},{'name':' Egg '}]}",
                     '{"id":3,"ingredients":[{"x":1}]}', '{"id":4,"ingredients":"n/a","extendedIngredients":["z"]}', '{"title":"no id"}')
    parsed = ig.parse_mapped(topic.select("partition", "offset", ig.decode_value("value").alias("json")))
    got = {r.id: r.ingredients for r in parsed.where("id is not null").collect()}
    assert got == {1: ["a", "b"], 2: [" Egg ", " Egg "], 3: None, 4: ["z"]}


@pytest.mark.parametrize("where", ["sf0001", "odd"])
def test_layouts_agree_with_the_fixed_one(spark, request, where):
    data = request.getfixturevalue(where)
    base = rows_of_spark(ingest_jobs.batch_ingest(spark, data), DOC_COLS)
    mapped = {r[0]: r for r in rows_of_spark(ingest_jobs.ingest_mapped(spark, data), DOC_COLS)}
    assert len(mapped) == len(base)
    for row in base:
        if row[3] and all(x is not None and not x.startswith("{") and not x.isdigit() for x in row[3]):
            assert mapped[row[0]] == row
    serving = ingest_jobs.ingest_layout(spark, data)
    assert serving.columns == ["doc_key", *SERVING_SCHEMA.fieldNames(), "batch_id"]
    assert_same_rows(rows_of_spark(serving, ["doc_key", "id", "title"]), [r[:3] for r in base if r[2] is not None])


@pytest.mark.parametrize("where", ["sf0001", "odd"])
def test_index_upkeep(spark, request, where):
    data = request.getfixturevalue(where)
    stored = rows_of_spark(read_table(spark, data, "recipe_docs"), DOC_COLS)
    times = {(r.partition, r.offset): r.ts for r in read_table(spark, data, "recipe_topic").select("partition", "offset", "ts").collect()}
    newest = {}
    for row in sorted(stored):
        newest[row[1]] = row
    fresh = rows_of_spark(ingest_jobs.batch_ingest(spark, data), DOC_COLS)
    for row in sorted(fresh, key=lambda r: (times[tuple(map(int, r[0].split(":")))], r[0])):
        newest[row[1]] = row
    assert_same_rows(rows_of_spark(ingest_jobs.upsert_recipes(spark, data), DOC_COLS), list(newest.values()))
    rebuilt = ingest_jobs.rebuild_index(spark, data)
    assert_same_rows(rows_of_spark(rebuilt, DOC_COLS[1:]), [r[1:] for r in stored])
    assert rebuilt.select("doc_key").distinct().count() == len(stored)
