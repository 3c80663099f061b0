"""Parsing, validation and quarantine of topic messages against plain Python."""

import json
import os

import pyarrow.parquet as pq
import pytest

from larder.operators import ingest as ig
from larder.plans import ingest_jobs as ij
from larder.session import read_table
from tests.compare import rows_of_spark


def compact(v):
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def py_parse(value: bytes | None):
    """The record a message holds, by the rules of the recipe schema; None if no object."""
    if value is None:
        return None
    text = value.decode("utf-8", errors="replace").lstrip(" \t\r\n")
    try:
        obj, _ = json.JSONDecoder().raw_decode(text)
    except ValueError:
        return "unparsed"
    if not isinstance(obj, dict):
        return None
    rid = obj.get("id")
    rid = rid if isinstance(rid, int) and not isinstance(rid, bool) and -2**31 <= rid < 2**31 else None

    def text_field(v):
        return v if isinstance(v, str) or v is None else compact(v)

    ing = obj.get("ingredients")
    ing = tuple(x if isinstance(x, str) or x is None else compact(x) for x in ing) if isinstance(ing, list) else None
    return (rid, text_field(obj.get("title")), ing, text_field(obj.get("instructions")))


def positions(path):
    seen = {}
    for r in pq.read_table(path).to_pylist():
        seen[(r["partition"], r["offset"])] = r["value"]
    return seen


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_parse_topic_matches_python(spark, request, where):
    data = request.getfixturevalue(where)
    msgs = positions(os.path.join(data, "recipe_topic.parquet"))
    got = {(r[0], r[1]): r[2:] for r in rows_of_spark(ij.parse_topic(spark, data),
                                                       ["partition", "offset", "id", "title", "ingredients",
                                                        "instructions"])}
    assert len(got) == len(msgs)
    checked = 0
    for pos, value in msgs.items():
        want = py_parse(value)
        if want == "unparsed":
            continue  # single-quoted or otherwise lenient JSON, covered by the made-up cases below
        want = want or (None, None, None, None)
        assert got[pos] == want, (pos, value[:200] if value else value)
        checked += 1
    assert checked > 0.9 * len(msgs)


def test_parse_made_up_messages(spark):
    # Made-up message values, one per parsing rule.
    cases = [
        ('{"id":1,"title":"a","ingredients":["x"],"instructions":"i","z":1}', (1, "a", ("x",), "i")),
        ('{"id":20,"ingredients":[]}', (20, None, (), None)),
        ('{"id":7,"title":"a","ingredients":"x","instructions":"i"}', (7, "a", None, "i")),
        ('{"id":8,"ingredients":[{"name":"x"},3,null]}', (8, None, ('{"name":"x"}', "3", None), None)),
        ('{"id":9,"title":12}', (9, "12", None, None)),
        ("{'id':16}", (16, None, None, None)),
        ('{"id":17,"id":18}', (18, None, None, None)),
        ('{"id":19} junk', (19, None, None, None)),
        ('{"title":"a"}', (None, "a", None, None)),
        ('{"id":"4","title":"a"}', (None, "a", None, None)),
        ('{"id":5.0}', (None, None, None, None)),
        ('{"id":2147483648}', (None, None, None, None)),
        ('{"ID":15}', (None, None, None, None)),
        ('[{"id":14}]', (None, None, None, None)),
        ('{"id":10,"title":"a"', (None, None, None, None)),
        ("not json", (None, None, None, None)),
        ("", (None, None, None, None)),
        (None, (None, None, None, None)),
        ('  {"id":3}', (3, None, None, None)),
    ]
    rows = [(0, i, None, None, v.encode() if v is not None else None) for i, (v, _) in enumerate(cases)]
    topic = spark.createDataFrame(rows, "partition int, offset long, ts timestamp, key binary, value binary")
    got = {r[1]: r[2:] for r in rows_of_spark(ig.parse_topic(topic), ["partition", "offset", "id", "title",
                                                                       "ingredients", "instructions"])}
    for i, (_, want) in enumerate(cases):
        assert got[i] == want, cases[i]
    reasons = {r.offset: r.reason for r in ig.rejected_messages(topic).collect()}
    assert reasons[8] == "no_id" and reasons[12] == "no_id" and reasons[13] == "no_object"
    assert reasons[14] == "no_object" and reasons[17] == "no_object" and 0 not in reasons


def test_invalid_utf8_is_replaced(spark):
    # Made-up bytes that are not valid UTF-8.
    raw = b'{"id":1,"title":"a\xff\xe2\x82b"}'
    topic = spark.createDataFrame([(0, 1, None, None, bytearray(raw))],
                                  "partition int, offset long, ts timestamp, key binary, value binary")
    (row,) = ig.decode_topic(topic).collect()
    assert row.json == raw.decode("utf-8", errors="replace")
    (rec,) = ig.parse_topic(topic).collect()
    assert rec.id == 1 and rec.title == "a��b"


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_counts_quarantine_and_estimate(spark, request, where):
    data = request.getfixturevalue(where)
    parsed = ij.parse_topic(spark, data)
    n_valid = parsed.where("id is not null").count()
    assert ij.count_valid(spark, data).first().n_valid == n_valid
    rejected = ij.rejected_messages(spark, data)
    assert rejected.count() + n_valid == parsed.count()
    assert rejected.join(parsed.where("id is not null"), ["partition", "offset"]).count() == 0
    audit = ij.audit_topic(spark, data).first()
    assert audit.n_messages == parsed.count() and audit.empty is False
    est = ij.approx_distinct_recipes(spark, data).first()
    true = parsed.where("id is not null").select("id").distinct().count()
    assert est.n_valid == n_valid and abs(est.approx_ids - true) <= 0.05 * true
    scan = ij.scan_topic_job(spark, data)
    assert scan.count() == parsed.count() and scan.columns == ["partition", "offset", "ts", "key", "value"]


@pytest.mark.parametrize("slice_offsets", [7, 1_000_000])
def test_clock_skew_equals_sequential_scan(spark, odd, slice_offsets):
    topic = read_table(spark, odd, "recipe_topic")
    want = {}
    times = {(r.partition, r.offset): r.ts for r in topic.collect()}
    last = {}
    for (partition, offset), ts in sorted(times.items()):
        n, late, most = want.get(partition, (0, 0, None))
        back = (last[partition] - ts).total_seconds() if partition in last else 0
        want[partition] = (n + 1, late + (back > 0), max(most or 0, back) if back > 0 else most)
        last[partition] = ts
    got = {r.partition: (r.n_messages, r.n_late, r.max_back_s) for r in ig.clock_skew(topic, slice_offsets).collect()}
    assert got == want
