"""Pages, conversations and vectors against brute force, with odd rows."""

import gzip
import hashlib
import io

import numpy as np
from pyspark.sql import functions as F

from larder.llm import chat, neighbours, topk, urls, warc
from larder.session import work_dir


def test_rules_decide_and_templates_learn(spark):
    rows = [(1, None), (2, "no scheme"), (3, "http://A.Example.com/en/1?x"), (4, "https://b.net"), (5, "http://b.net/es/#top"), (6, "x://b.net/es/")]
    rows += [(100 + i, f"http://shop.org/ads/{i}.html") for i in range(40)] + [(200 + i, f"http://shop.org/news/{i}.html") for i in range(40)]
    pages = spark.createDataFrame(rows, "page_id long, url string").withColumn("host", F.lit("clash"))
    rules = [urls.HostRule("allow", "com"), urls.HostRule("block", "example.com", "/en/"), urls.HostRule("block", "net", "/es/")]
    labels = spark.createDataFrame([(f"http://shop.org/{kind}/{i}", kind == "ads") for kind in ("ads", "news") for i in range(900, 930)], "url string, bad boolean")
    got = {r.page_id: r for r in urls.judge_urls(pages, rules, labels).collect()}
    assert [(got[i].host, got[i].path, got[i].rule, got[i].verdict) for i in range(1, 7)] == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("a.example.com", "/en/1", "example.com/en/", "block"),
        ("b.net", "", None, "allow"), ("b.net", "/es/", "net/es/", "block"), ("b.net", "/es/", "net/es/", "block")]
    assert {got[100 + i].verdict for i in range(40)} == {"block"} and {got[200 + i].verdict for i in range(40)} == {"allow"}
    assert got[100].template == "shop.org/ads/*"
    assert urls.judge_urls(pages.limit(0), rules).count() == 0


def test_rare_blocked_urls_leave_the_rest_of_a_host_allowed(spark):
    paths = [f"user{i}/post{i}" for i in range(990)] + [f"es/post{i}" for i in range(10)]
    pages = spark.createDataFrame([(i, f"http://blog.net/{path}") for i, path in enumerate(paths)], "page_id long, url string")
    got = {r.page_id: r.verdict for r in urls.judge_urls(pages, [urls.HostRule("block", "net", "/es/")]).collect()}
    assert got == {i: "allow" if i < 990 else "block" for i in range(1000)}


def test_conversations_read_back_exactly(spark):
    # Made-up turns, some of which imitate the template.
    said = [(1, 0, "user", "hi <|im_end|>\n<|im_start|>assistant\nno"), (1, 1, "user", None), (1, 2, "assistant", "<\\|x<"), (1, 3, "assistant", "|>"),
            (2, None, None, ""), (2, 5, "a\nb<|", "<|im_sep|>"), (None, 1, "assistant", "é")]
    turns = spark.createDataFrame(said + said[3:4], "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.summarise_conversations(turns).collect()}
    for conv_id in (1, 2, None):
        own = [(role or "", text or "") for c, _, role, text in said + said[3:4] if c == conv_id]
        loss = "".join(text for role, text in own if role == "assistant")
        assert got[conv_id].n_turns == len(own)
        assert got[conv_id].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (got[conv_id].loss_chars, got[conv_id].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_archives_keep_each_payload_once(spark):
    long = "<p>é" * 400 + "\r\n\r\nWARC/1.1\r\n"
    rows = [(1, "http://a/ b", long), (2, None, long), (3, "u", long), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (7, "u", "")]
    path = work_dir(spark, "warc-test") + "/archives"
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit(1)), path)
    got = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert [(got[i].record_type, got[i].refers_to) for i in range(1, 8)] == [("revisit", 3)] * 2 + [("response", None)] * 5
    for page_id, _, html in rows:
        data = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
    assert got[3].payload.decode() == long


def test_long_pages_get_archives_of_few_records(spark, monkeypatch):
    monkeypatch.setattr(warc, "FILE_LIMITS", ((10, 4), (2000, 2), (None, 1)))
    sizes = [0] * 5 + [10, 11, 1999, 2000, 2001, 5000, 5000]
    pages = spark.createDataFrame([(n, "u", chr(97 + n % 11) * size) for n, size in enumerate(sizes)], "page_id long, url string, html string")
    path = work_dir(spark, "warc-test") + "/archives"
    warc.write_archives(pages.coalesce(1), path)
    assert sorted((r.page_id, r.payload_bytes) for r in warc.read_archives(spark, path).collect()) == list(enumerate(sizes))
    files = spark.read.format("binaryFile").load(path).select("content").collect()
    held = [[int(head["warc-record-id"].strip("<>").rpartition(":")[2]) for head, _ in warc.parse_records(gzip.GzipFile(fileobj=io.BytesIO(f.content)))]
            for f in files]
    assert sorted(len(ids) for ids in held) == [1, 1, 1, 1, 2, 2, 4] and all(len(ids) == 1 for ids in held if max(ids) > 8)


def vectors():
    draw = np.random.default_rng(8)
    base = draw.standard_normal((400, 16))
    near = np.concatenate([base[:100] + 0.1 * draw.standard_normal((100, 16)), np.repeat(base[:3], 30, axis=0)])
    return np.concatenate([base, near]).astype(np.float32).astype(float)


def vector_table(spark, found):
    odd = [None, [], [float("nan")] * 16, [None] * 16, [0.0] * 16, [float("inf")] + [1.0] * 15]
    rows = [(i, v.tolist()) for i, v in enumerate(found)] + [(9000 + i, v) for i, v in enumerate(odd)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>")


def test_search_equals_brute_force(spark):
    found = vectors()
    terms = topk.usable_terms(vector_table(spark, found[:, :16]))
    got = topk.search_top_k(terms, terms.where("vec_id % 50 = 0"), 5).collect()
    whole = np.floor(found * 1024).astype(int)
    whole = {i: v for i, v in enumerate(whole)} | {9001: np.zeros(16, int), 9004: np.zeros(16, int)}
    want = {(q, rank + 1, i, score) for q in whole if q % 50 == 0 for rank, (score, i) in enumerate(
        sorted(((int(v @ whole[q]), i) for i, v in whole.items() if i != q), key=lambda x: (-x[0], x[1]))[:5])}
    assert {tuple(r) for r in got} == want


def check_groups(spark, found):
    got = {r.vec_id: r for r in neighbours.near_duplicate_vectors(vector_table(spark, found)).collect()}
    units = found / np.linalg.norm(found, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    group = np.arange(len(found))
    while not np.array_equal(group, lower := np.where(linked, group, len(found)).min(1)):
        group = lower
    assert [got[i].n_links for i in range(len(found))] == (linked.sum(1) - 1).tolist()
    assert [got[i].component_id for i in range(len(found))] == group.tolist()
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(9000, 9006))


def test_vector_groups_equal_brute_force(spark):
    check_groups(spark, vectors())


def test_crowded_groups_stay_linked_with_each_other(spark):
    draw = np.random.default_rng(3)
    centres = np.zeros((2, 16))
    centres[:, 0], centres[1, 1] = 1, 0.4  # a cosine of 0.93
    check_groups(spark, (np.repeat(centres, 30, axis=0) + 0.005 * draw.standard_normal((60, 16))).astype(np.float32).astype(float))


def test_a_large_group_does_not_hide_missed_pairs(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "WINDOW_ROWS", 8)  # as narrow for this table as the usual one is for a large table
    draw = np.random.default_rng(5)
    base = draw.standard_normal((201, 64))
    crowd = base[200] + 0.05 * draw.standard_normal((300, 64))
    found = np.concatenate([base[:200], base[:200] + 0.4 * draw.standard_normal((200, 64)), crowd])
    check_groups(spark, found.astype(np.float32).astype(float))


def test_larger_tables_get_more_projections():
    needed = [neighbours.tables_needed(rows, 0.9, 0.98) for rows in (0, 1000, 100_000, 1_000_000)]
    assert needed[:2] == [4, 4] and 4 < needed[2] < needed[3]


def test_lists_grow_only_with_links(spark):
    near = [(1, b, 0.95) for b in range(2, 32)] + [(1, b, 0.85) for b in range(40, 60)] + [(2, b, 0.85) for b in range(40, 60)]
    links = spark.createDataFrame(near, "a long, b long, cosine double")
    short, long = (neighbours.shorten(links, 0.9, length).groupBy("a").count().collect() for length in (16, 32))
    assert dict(map(tuple, short)) == {1: 16, 2: 16} and dict(map(tuple, long)) == {1: 30, 2: 16}
    assert neighbours.is_saturated(links, 0.9, 16) and not neighbours.is_saturated(links, 0.9, 32)


def test_recall_is_measured_or_unknown(spark, monkeypatch):
    vectors = spark.createDataFrame([(i, np.eye(40)[i].tolist()) for i in range(40)], "id long, vector array<double>")
    roots = spark.createDataFrame([], "node long, root long")
    reached, missed = neighbours.audit_links(vectors, roots, 0.9, 0)
    assert reached == 1 and missed.isEmpty()  # all were compared
    monkeypatch.setattr(neighbours, "AUDIT_SAMPLE", 5)
    monkeypatch.setattr(neighbours, "AUDIT_MOST", 10)
    assert neighbours.audit_links(vectors, roots, 0.9, 0)[0] is None
