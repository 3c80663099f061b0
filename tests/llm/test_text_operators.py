"""Small hand-made tables with odd rows: null and empty texts, repeated rows, extra columns with clashing names."""

import os
import pickle
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm import mixing, packing, secrets, simhash, toxicity
from larder.llm.automaton import StringAutomaton, log_likelihood
from larder.llm.components import connected_components
from larder.llm.differencing import balanced_windows
from larder.llm.gray_index import GrayIndex, gray_rank

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, component_id string, size int"


def documents(spark, texts, sources=("a", "b", None)):
    rows = [(i, text, "en", sources[i % len(sources)], len(text or ""), None, "x", 7) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(300)]
    made = [" ".join(draw.choices(words, k=draw.randint(1, 400))) for _ in range(60)]
    return [None, "", " \t\n", "one", "Ünï <|endoftext|> 'll \n\n  x", *made, made[0], made[0] + " more", "word " * 30_000]


def test_windows_hold_every_item_within_capacity():
    lengths = np.random.default_rng(1).integers(1, 257, 700)
    window = balanced_windows(lengths, 1024)
    sums = np.bincount(window, lengths)
    assert len(window) == 700 and sums.max() <= 1024 and sums.mean() > 1000
    assert len(balanced_windows(np.array([], int), 1024)) == 0


def test_packing_is_an_exact_round_trip(spark, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packing.pack_documents(documents(spark, texts)).collect():
        pieces[row.doc_id].append((row.start, np.frombuffer(row.ids, "<u4")))
        sequences[row.sequence_id].append((row.offset, row.length))
        assert row.length == len(row.ids) // 4
    for doc_id, text in enumerate(texts):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert np.concatenate([ids for _, ids in sorted(pieces[doc_id], key=lambda p: p[0])]).tolist() == want
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 1024


def test_mix_comes_near_its_targets_and_repeats_exactly(spark):
    docs = documents(spark, [None, ""] + ["w " * (i % 7 + 1) for i in range(3000)])
    mixed = mixing.mix_sources(docs).toPandas()
    again = mixing.mix_sources(docs).toPandas()
    assert mixed.sort_values("doc_id").taken.tolist() == again.sort_values("doc_id").taken.tolist()
    by_source = mixed.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), size=("size", "sum"))
    assert (abs(by_source.taken - by_source.target) <= 7).all() and (mixed.taken <= 2 * mixed["size"]).all()
    # Weights 3, 1, 2: the first source is full at twice its size, the rest is shared 1 to 2.
    first, second, third = by_source.target
    assert first == pytest.approx(2 * by_source["size"].iloc[0]) and third == pytest.approx(2 * second)
    taken = mixing.take_mix(docs)
    assert taken.columns == docs.columns and taken.count() == mixed.copies.sum()
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_gray_index_finds_what_brute_force_finds():
    draw = np.random.default_rng(3)
    codes = draw.integers(0, 2 ** 63, 900, dtype=np.uint64)
    codes = np.unique(np.concatenate([codes, codes[:300] ^ np.uint64(0b10011), codes[:50] ^ np.uint64(0b11111)]))
    codes = codes[np.argsort(gray_rank(codes))]
    found = {(a, b) for left, right in GrayIndex(codes).search(codes, 4) for a, b in zip(left.tolist(), right.tolist())}
    assert found == set(zip(*(x.tolist() for x in np.nonzero(np.bitwise_count(codes[:, None] ^ codes) <= 4))))


def test_links_across_many_ranges_equal_brute_force(spark):
    draw = np.random.default_rng(7)
    codes = draw.integers(-2 ** 63, 2 ** 63 - 1, 700)
    near = [codes[:300] ^ (1 << draw.integers(0, 63, 300)) ^ (1 << draw.integers(0, 63, 300)) for _ in range(2)]
    codes = np.unique(np.concatenate([codes, *near, [0, -1, -2 ** 63]]))
    table = spark.createDataFrame([(c,) for c in codes.tolist()], "code long")
    roots = {r.node: r.root for r in connected_components(simhash.link_fingerprints(table, 4, range_rows=25)).collect()}
    linked = np.bitwise_count((codes[:, None] ^ codes).view(np.uint64)) <= 4
    group = codes
    while not np.array_equal(group, lower := np.where(linked, group, 2 ** 63 - 1).min(1)):
        group = lower
    assert [roots.get(c, c) for c in codes.tolist()] == group.tolist()


def test_near_duplicates_keep_one_of_each_group(spark, texts):
    docs = documents(spark, texts)
    groups = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert [groups[i].component_id for i in range(4)] == [0, 0, 0, 3] and groups[0].fingerprint == 0
    assert groups[65].component_id == 5
    kept = simhash.drop_near_duplicates(docs.union(docs.where("doc_id = 5")))
    assert kept.columns == docs.columns
    ids = sorted(r.doc_id for r in kept.select("doc_id").collect())
    assert ids == sorted({r.component_id for r in groups.values()})
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_secrets_are_found_and_redacted(spark):
    # Made-up credentials.
    draw = random.Random(2)
    keys = ["".join(draw.choices("0123456789abcdef", k=40)) for _ in range(200)]
    plain = ["anordinarylongword" + "".join(draw.choices("aeionst", k=6)) for _ in range(200)]
    docs = documents(spark, [f"é Token = \"{k}\" {w}" for k, w in zip(keys, plain)] + [None, "", "password=abc", f"see {keys[0][:22]} here"])
    spans = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.find_secrets(docs).collect()}
    assert spans[0] == [("assign", 2, 51), ("hex", 11, 51)]
    assert spans[200] == spans[201] == spans[202] == [] and spans[203] == [("learned", 4, 26)]
    clean = {r.doc_id: r for r in secrets.redact_secrets(docs).collect()}
    assert clean[203].text == "see [secret] here" and clean[203].n_chars == 17 and clean[200].text is None
    assert clean[0].text == f"é [secret]\" {plain[0]}" and not any(re.search("[0-9a-f]{20}", r.text or "") for r in clean.values())


def test_automaton_prefers_its_own_format():
    draw = random.Random(4)
    numbers = StringAutomaton("".join(draw.choices("0123456789", k=12)) for _ in range(300)).table()
    assert log_likelihood(numbers, "402938475610") > log_likelihood(numbers, "4029384x5610") > log_likelihood(numbers, "abcdefghijkl")


def test_formats_find_credentials_without_their_context_and_spare_numbers(spark):
    # Made-up credentials, numbers and words.
    draw = random.Random(12)
    keys = ["".join(draw.choices("0123456789abcdef", k=draw.choice((32, 40)))) for _ in range(400)]
    words = ["".join(draw.choices("aeionst", k=draw.randint(16, 25))) for _ in range(400)]
    found = secrets.find_tokens(documents(spark, [f"secret={k} {w}" for k, w in zip(keys[:200], words)] + ["token: " + "x" * 5000, None]))
    formats = secrets.learn_formats(found)
    assert b"larder" not in pickle.dumps(formats)  # executors may lack the package
    assert sum(secrets.is_credential(k, formats) for k in keys[200:]) >= 195
    numbers = ["".join(draw.choices("0123456789", k=draw.randint(16, 24))) for _ in range(200)]
    assert sum(secrets.is_credential(x, formats) for x in numbers + words[200:]) <= 4


def test_toxicity_is_learned_from_labels(spark):
    draw = random.Random(6)
    words = ["".join(draw.choices("abcdefgh", k=4)) for _ in range(200)]
    toxic = [i % 4 == 0 for i in range(1200)]
    # "zork" and "blarg" stand for insults.
    docs = documents(spark, [" ".join(draw.choices(words, k=40) + ["zork blarg"] * bad) for bad in toxic] + [None, ""])
    labels = spark.createDataFrame([(i, int(bad)) for i, bad in enumerate(toxic[:800])] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity_score(F.col("text"), model, spark).alias("s")).collect()}
    assert all((scores[i] >= 0.5) == toxic[i] for i in range(800, 1200)) and scores[1200] == scores[1201] < 0.5
    untrained = toxicity.train_toxicity(docs, labels.limit(0))
    assert untrained == {} and docs.where(toxicity.toxicity_score(F.col("text"), untrained, spark) > 0).isEmpty()
