"""Lake, index and topic sinks: round trips, replays and failure handling."""

import json
import os

import pyarrow.parquet as pq
import pytest
from larder.plans import ingest_jobs
from larder.session import read_table
from larder.sources import api
from tests.compare import assert_same_rows, json_value, rows_of_spark

DOC_COLS = ["doc_key", "id", "title", "ingredients", "instructions", "batch_id"]


def test_merge_replaces_only_its_batch_and_is_idempotent(spark, sf0001):
    merged = ingest_jobs.merge_index(spark, sf0001)
    old = read_table(spark, sf0001, "recipe_docs")
    kept = rows_of_spark(old.where("batch_id != 'airflow_batch_0'"), DOC_COLS)
    new = rows_of_spark(ingest_jobs.batch_ingest(spark, sf0001), DOC_COLS)
    assert_same_rows(rows_of_spark(merged, DOC_COLS), kept + new)


def test_fetch_retries_and_masks_credentials(spark):
    # Made-up credential and upstream behaviour for the test.
    secret = "k3y-made-up"
    attempts = {}

    def transport(url, timeout):
        run = url.split("number=")[1].split("&")[0]
        attempts[run] = attempts.get(run, 0) + 1
        if run == "1":
            raise OSError(f"connection refused for {url}")
        if run == "2" and attempts[run] < 3:
            return 503, ""
        return 200, '{"recipes": []}'

    status, body, error = api.fetch_one(transport, api.call_url("http://x", 1, None, secret), 1, 3, 0,
                                        sleep=lambda s: None)
    assert status is None and secret not in api.mask(error, secret) and attempts["1"] == 4
    status, body, error = api.fetch_one(transport, api.call_url("http://x", 2, None, secret), 1, 3, 0,
                                        sleep=lambda s: None)
    assert status == 200 and attempts["2"] == 3 and error is None
    calls = spark.createDataFrame([(1, 1, None), (2, 5, "x,y")], "run_id long, n_requested int, tags string")

    def offline(url, timeout):
        raise OSError(f"no route for {url}")

    rows = api.fetch_api(calls, "http://recipes.invalid/r", secret, transport=offline, retries=1,
                         backoff=0).collect()
    assert len(rows) == 2 and all(r.status is None and secret not in r.error and "***" in r.error for r in rows)


def test_failed_calls_share_their_waits():
    # Made-up upstream behaviour: one call in three gets through.
    def transport(url, timeout):
        if url.endswith("0"):
            return 200, url
        raise OSError("no route")

    waits = []
    got = api.fetch_all(transport, [f"http://x/{i % 3}" for i in range(60)], 1, 3, 1, sleep=waits.append)
    assert waits == [2, 4]
    assert [(status, error) for _, status, _, error in got] == [(200, None), (None, "OSError: no route"), (None, "OSError: no route")] * 20


def py_messages(data_dir):
    calls = pq.read_table(os.path.join(data_dir, "fetch_calls.parquet")).to_pylist()
    resp = {r["run_id"]: r for r in pq.read_table(os.path.join(data_dir, "api_responses.parquet")).to_pylist()}
    seed = sorted(pq.read_table(os.path.join(data_dir, "fallback_recipes.parquet")).to_pylist(),
                  key=lambda r: r["fallback_no"])
    out = []
    for c in calls:
        r = resp.get(c["run_id"])
        items = None
        if r and r["status"] is not None and 200 <= r["status"] <= 299 and r["body"] is not None:
            try:
                obj, _ = json.JSONDecoder().raw_decode(r["body"].lstrip())
                if isinstance(obj, dict) and isinstance(obj.get("recipes"), list) and obj["recipes"]:
                    items = obj["recipes"]
            except ValueError:
                pass
        if items:
            out += [(c["run_id"], i, False, json_value(json.dumps(x))) for i, x in enumerate(items)]
        else:
            out += [(c["run_id"], i, True, json_value(json.dumps({k: s[k] for k in
                                                                  ["id", "title", "ingredients", "instructions"]})))
                    for i, s in enumerate(seed)]
    return out
