"""Repeated passages, hash-tree manifests and resampling against plain-Python versions over small made-up tables."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from larder.llm import merkle, repeats, resampling
from larder.llm.burrows_wheeler import join_texts, repeated_starts
from larder.llm.ordering import number_rows
from pyspark.sql import functions as F

# The last columns have names that the operators use themselves.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, id string, row int, digest string, "
          "weight double, spans int, tree int, copy int")


def documents(spark, texts, ids=None):
    rows = [(i, text, ("en", "é", None)[n % 3], None if n % 5 == 0 else "s", None if n % 7 == 0 else len(text or ""), "x", 1, "y", 0.5, 2, 3, 4)
            for n, (i, text) in enumerate(zip(ids or range(len(texts)), texts))]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdefgé", k=draw.randint(1, 9))) for _ in range(400)]
    made = [" ".join(draw.choices(words, k=draw.randint(1, 120))) for _ in range(50)]
    shared = " ".join(draw.choices(words, k=60))
    line = " ".join(draw.choices(words, k=12))
    mixed = [f"{a[:draw.randint(0, 90)]}{shared[draw.randint(0, 60):]}{b[:40]} {line} {b[40:90]}" for a, b in zip(made, made[1:])]
    return [None, "", "short", "ab" * 400, *made, *mixed, made[0], made[1] + " more", "long text " + " ".join(draw.choices(words, k=60_000))]


def without_repeats(texts, length=100):
    seen, results = set(), []
    for text in texts:
        content = (text or "").encode()
        gone = [False] * len(content)
        for at in range(len(content) - length + 1):
            if content[at:at + length] in seen:
                gone[at:at + length] = [True] * length
            seen.add(content[at:at + length])
        results.append((len(content), bytes(x for x, dropped in zip(content, gone) if not dropped)))
    return results


def test_index_finds_substrings_that_start_earlier():
    draw = random.Random(1)
    for length in (1, 3, 9, 40):
        base = "".join(draw.choices("ab", k=90))
        made = [("".join(draw.choices("ab", k=9)) + base[draw.randint(0, 30):draw.randint(40, 90)]).encode() for _ in range(9)]
        joined, seen, want = join_texts(made).tobytes(), set(), []
        for at in range(len(joined)):
            part = joined[at:at + length]
            if len(part) == length and b"\xff" not in part:
                want += [at] if part in seen else []
                seen.add(part)
        assert repeated_starts(made, length).tolist() == want


@pytest.mark.parametrize("crowd", [repeats.CROWD, 5])
def test_repeated_passages_are_removed_to_the_byte(spark, texts, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    monkeypatch.setattr(repeats, "CROWD_SAMPLED", min(crowd, 20))
    got = {r.doc_id: r for r in repeats.remove_repeats(documents(spark, texts)).collect()}
    assert [(got[i].n_bytes, bytes(got[i].kept)) for i in range(len(texts))] == without_repeats(texts)
    for row in got.values():
        assert row.n_bytes - sum(x.end - x.start for x in row.removed) == len(row.kept)
        assert all(a.end < b.start for a, b in zip(row.removed, row.removed[1:]))


def test_repeats_in_odd_tables(spark, texts):
    passage = texts[-1][:300]
    docs = documents(spark, [passage, passage, "x" + passage, passage], ids=[None, 4, 4, 9])
    kept = sorted((-1 if r.doc_id is None else r.doc_id, len(r.kept)) for r in repeats.remove_repeats(docs).collect())
    assert kept == [(-1, len(passage.encode())), (4, 0), (4, 1), (9, 0)]
    twice = repeats.remove_repeats(docs.where("doc_id = 9").unionAll(docs.where("doc_id = 9"))).collect()
    assert [len(r.removed) for r in twice] == [0, 0]
    assert repeats.remove_repeats(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        repeats.remove_repeats(docs, length=20)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row))


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([sha("".join(found[-1][i:i + 2])) for i in range(0, len(found[-1]), 2)])
    return found


@pytest.mark.parametrize("block_levels", [1, 3, 10])
def test_manifest_equals_one_built_in_memory(spark, texts, monkeypatch, block_levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", block_levels)
    monkeypatch.setattr(merkle, "BLOCK_LEAVES", 2 ** block_levels)
    docs = documents(spark, texts[:31]).withColumn("other", F.when(F.col("doc_id") % 4 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars")))
    rows = [tuple(r) for r in docs.select("doc_id", "source", "lang", "n_chars", "text").orderBy("doc_id").collect()]
    langs = [None, "en", "é"]
    trees = [levels([leaf(r) for r in rows if r[2] == lang]) for lang in langs]
    top = levels([tree[-1][0] for tree in trees])
    got = {r.doc_id: r for r in merkle.audit_copy(docs, {"n_chars": "other"}).collect()}
    for number, (lang, tree) in enumerate(zip(langs, trees)):
        for at, row in enumerate(r for r in rows if r[2] == lang):
            changed = row[0] % 4 == 0 and row[3] is not None
            folded, proof = leaf((*row[:3], row[3] + 1, row[4]) if changed else row), ""
            for nodes, place in [(x, at >> i) for i, x in enumerate(tree[:-1])] + [(x, number >> i) for i, x in enumerate(top[:-1])]:
                beside = nodes[place ^ 1] if place ^ 1 < len(nodes) else ""
                folded, proof = sha(beside + folded if place & 1 else folded + beside), proof + beside
            assert tuple(got[row[0]]) == (row[0], leaf(row), tree[-1][0], top[-1][0], proof, folded, not changed)


def test_manifest_of_odd_tables(spark):
    docs = documents(spark, [None], ids=[None])
    only, = merkle.audit_copy(docs, {}).collect()
    assert only.leaf == only.subroot == only.root and only.proof == "" and only.verified
    twice = merkle.audit_copy(docs.unionAll(docs), {"lang": "lang"}).collect()
    assert len(twice) == 2 and {r.root for r in twice} == {sha(only.leaf * 2)}
    assert merkle.audit_copy(docs.limit(0), {"n_chars": "row"}).count() == 0


def test_a_version_shares_untouched_nodes():
    tree = merkle.VersionedTree([sha(str(i)) for i in range(8)], 3)
    before, root = len(tree.digests), tree.root
    version = tree.change(5, sha("new"))
    assert len(tree.digests) == before + 4 and tree.root == root
    assert tree.children[version][0] == tree.children[root][0]
    assert tree.digests[version] == merkle.VersionedTree([sha("new" if i == 5 else str(i)) for i in range(8)], 3).digests[14]


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_equals_plain_python(spark, texts, longest):
    docs, buckets = documents(spark, texts), 50
    wanted = [texts[5], "Straße 12x, [a]_b", None, texts[9].upper()]

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    found = [features(text) for text in texts]
    s, t = (Counter(x for _, codes in group for x in codes) for group in (found, map(features, wanted)))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    want = {}
    for i, (n, codes) in enumerate(found):
        weight, u = sum(gain[x] for x in codes), (int(sha(f"2024:{i}")[:8], 16) + 0.5) / 2 ** 32
        want[i] = [n, len(codes), weight, weight + math.floor(-1000 * math.log(-math.log(u)))]
    long = sorted((i for i in want if want[i][0] >= 20), key=lambda i: (-want[i][3], i))
    rank = {i: place + 1 for place, i in enumerate(long[:30 * len(long) // 100])}
    target = spark.createDataFrame([(1, x) for x in wanted], "doc_id int, text string")
    drawn = resampling.draw_like_target(docs, target, percent=30, longest=longest, buckets=buckets)
    assert {r.doc_id: tuple(r)[1:] for r in drawn.collect()} == {i: (*want[i][1:], rank.get(i)) for i in want}


def test_draw_from_odd_tables(spark, texts):
    docs, none = documents(spark, [texts[5], texts[5], None], ids=[3, 3, None]), documents(spark, []).select("text")
    drawn = resampling.draw_like_target(docs, none, percent=100, least_words=1).collect()
    assert sorted((r.doc_id or 0, r.rank or 0) for r in drawn) == [(0, 0), (3, 1), (3, 2)]
    assert resampling.draw_like_target(docs.limit(0), none).count() == 0


def test_rows_are_numbered_in_order(spark):
    values = np.random.default_rng(2).permutation(500).tolist() + [None]
    rows = number_rows(spark.createDataFrame([(x,) for x in values], "v int").repartition(7), F.desc("v")).collect()
    assert {r.v: r.row for r in rows} == {x: 499 - x if x is not None else 500 for x in values}
