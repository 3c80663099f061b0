"""Recipe versions, reply changes, shopping gains and repaired groceries, against plain-Python versions."""

from collections import defaultdict
from datetime import datetime
from itertools import groupby

import pytest

from larder.operators import  search as sx, spelling
from larder.operators import ingest as ig
from larder.plans import ingest_jobs, search_jobs
from larder.session import read_table
from larder.sources.topic import FileTopic, scan_topic
from tests.compare import assert_same_rows

WHITE = "".join(map(chr, (9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288)))


def item(text):
    return text.strip(WHITE).lower()


def versions(rows):
    """Runs of equal content of one id, in order of time and key."""
    by_id, out = defaultdict(list), []
    for r in rows:
        content = (r.title, None if r.ingredients is None else tuple(r.ingredients), r.instructions)
        by_id[r.id].append((r.ts, r.doc_key, content))
    for i, messages in by_id.items():
        runs = [(content, list(run)) for content, run in groupby(sorted(messages, key=lambda m: m[:2]), key=lambda m: m[2])]
        for n, (content, run) in enumerate(runs):
            until = runs[n + 1][1][0][0] if n + 1 < len(runs) else None
            out.append((i, n + 1, *content, run[0][0], until, len(run)))
    return out


def flat(rows):
    return [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows]


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_history_of_the_topic(spark, request, where):
    data = request.getfixturevalue(where)
    topic = scan_topic(spark, FileTopic(data, "recipe_topic.parquet"))
    messages = ig.timed_documents(topic, "b").dropDuplicates(["doc_key"]).collect()
    assert_same_rows(flat(ingest_jobs.recipe_history(spark, data).collect()), versions(messages))


def test_reply_changes_compare_texts(spark):
    def index(*docs):
        return sx.SearchIndex.from_documents(spark.createDataFrame(
            [(k, 1, t, [t], None, "b") for k, t in docs],
            "doc_key string, id int, title string, ingredients array<string>, instructions string, batch_id string"))
    requests = spark.createDataFrame([(1, ["egg"], "egg"), (2, ["rice"], None), (3, ["kale"], None), (4, None, None)],
                                     "request_id long, groceries array<string>, meal_type string")
    old, new = index(("1", "egg"), ("2", "rice")), index(("0", "egg"), ("3", "kale"))
    got = {r.request_id: (r.old_doc_key, r.new_doc_key) for r in sx.reply_changes(old, new, requests).collect()}
    assert got == {2: ("2", None), 3: (None, "3")}
    assert sx.reply_changes(old, old, requests).isEmpty()


def test_reply_changes_of_a_refresh(spark, sf0001):
    requests = read_table(spark, sf0001, "search_requests")
    old = {r.request_id: r for r in search_jobs.answer_requests(spark, sf0001).collect()}
    merged = sx.SearchIndex.from_documents(ingest_jobs.merge_index(spark, sf0001))
    want = [(r.request_id, old[r.request_id].doc_key, r.doc_key, old[r.request_id].reply, r.reply)
            for r in sx.answer_requests(merged, requests).collect() if r.reply != old[r.request_id].reply]
    assert want
    assert_same_rows([tuple(r) for r in ingest_jobs.reply_changes(spark, sf0001).collect()], want)


def gains(requests, docs):
    need = [(d.id, {item(x) for x in d.ingredients or [] if x is not None}) for d in docs]
    out = []
    for r in requests:
        have = {item(x) for x in r.groceries or [] if x is not None}
        cookable, more = {i for i, n in need if n and n <= have}, defaultdict(set)
        for i, n in need:
            if len(n - have) == 1 and i not in cookable:
                more[min(n - have)].add(i)
        out += [(r.request_id, x, len(ids)) for x, ids in more.items()]
    return out


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_shopping_gains(spark, request, where):
    data = request.getfixturevalue(where)
    want = gains(read_table(spark, data, "search_requests").collect(), read_table(spark, data, "recipe_docs").collect())
    assert_same_rows([tuple(r) for r in search_jobs.shopping_gains(spark, data).collect()], want)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def corrected(requests, docs):
    known, cache = defaultdict(int), {}
    for d in docs:
        for x in {item(x) for x in d.ingredients or [] if x is not None}:
            known[x] += 1

    def closest(x):
        if x not in cache:
            most = 0 if len(x) < 3 else 1 if len(x) < 6 else 2
            near = [(edits(x, k), -n, k) for k, n in known.items() if most and abs(len(k) - len(x)) <= most]
            cache[x] = min((k for k in near if k[0] <= most), default=(0, 0, None))[2]
        return cache[x]

    for r in requests:
        if r.groceries is None:
            yield r.request_id, None, 0, 0
            continue
        items = [None if x is None else item(x) for x in r.groceries]
        strange = [x for x in items if x and x not in known]
        fixed = sum(closest(x) is not None for x in strange)
        yield r.request_id, tuple(closest(x) or x if x and x not in known else x for x in items), fixed, len(strange) - fixed


@pytest.mark.parametrize("where", ["sf0001", "odd"])
def test_groceries_are_corrected(spark, request, where):
    data = request.getfixturevalue(where)
    want = list(corrected(read_table(spark, data, "search_requests").collect(), read_table(spark, data, "recipe_docs").collect()))
    assert_same_rows(flat(search_jobs.correct_groceries(spark, data).collect()), want)


@pytest.mark.parametrize("bound", [1_000_000, 0])
def test_short_and_foreign_items(spark, bound):
    """Made-up misspellings at the limits of what may be corrected."""
    docs = spark.createDataFrame([("1", ["egg", "rice", "味噌汁", "ab", "tomato", "potato", "𝒶𝒷𝒸𝒹"]), ("2", ["Rice", "mice", None, ""])],
                                 "doc_key string, ingredients array<string>")
    items = ["eg", "abc", "eggs", "dice", "味噌", "味噌汁汁", "omato", "pomato", "otamot", "tomatoes", "matoto", "𝒶𝒷𝒸", "", None, " EGG ", "x" * 5000]
    requests = spark.createDataFrame([(1, items), (2, []), (3, None), (4, items[::-1] * 2)], "request_id long, groceries array<string>")
    got = spelling.correct_groceries(requests, docs, max_broadcast_rows=bound)
    assert_same_rows(flat(got.collect()), list(corrected(requests.collect(), docs.collect())))
    assert_same_rows(flat(spelling.correct_groceries(got, docs).select("groceries").collect()), flat(got.select("groceries").collect()))
