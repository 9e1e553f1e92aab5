"""Web archives, the URL filter and tool-call linking. Pages, URLs and chats are made up for the tests."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from orderlens.llm.archives import read_archives, read_record, write_archives
from orderlens.llm.tool_calls import link_tool_calls, order_calls
from orderlens.llm.url_filter import judge_urls

RULES = {"org/": "allow", "example.org/es/": "block", "com/": "allow", "net/bad/": "block"}


def test_archives_return_what_was_written(spark, scratch_dir):
    long, other = "ü" * 600, "y" * 1500
    pages = [(1, "http://a.b/c d\n", long), (5, None, long), (3, "x", long), (4, "x", "short"), (6, "x", "short"), (7, "x", None), (8, "x", other)]
    folder = f"{scratch_dir}/archives"
    table = spark.createDataFrame([(*p, "z") for p in pages], "page_id bigint, url string, html string, page string")
    index = write_archives(table.repartition(1), folder, frame_bytes=1500, bundle_bytes=1)
    found = {r["page_id"]: r for r in read_archives(index, folder, payloads=True).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in found.items() if r["record_type"] == "revisit"} == {1: ("revisit", 5), 3: ("revisit", 5)}
    for page, _, html in pages:
        assert found[page]["payload_bytes"] == len((html or "").encode())
        if found[page]["record_type"] == "response":
            assert bytes(found[page]["payload"]).decode() == (html or "")
    for row in index.collect():
        assert read_record(folder, row["bundle"], row["frame"], row["offset"])["page_id"] == row["page_id"]


def test_rows_that_share_an_id_keep_their_payloads(spark, scratch_dir):
    a, b = "a" * 1200, "b" * 1200
    table = spark.createDataFrame([(1, "u", a), (1, "u", b), (2, "u", a), (None, "u", b)], "page_id bigint, url string, html string")
    folder = f"{scratch_dir}/shared-ids"
    found = read_archives(write_archives(table, folder), folder, payloads=True).collect()
    got = {(r["page_id"], r["record_type"], r["refers_to"], bytes(r["payload"]).decode()[:1]) for r in found}
    assert got == {(1, "revisit", 2, ""), (1, "response", None, "b"), (2, "response", None, "a"), (None, "response", None, "b")}


def test_frames_are_read_by_many_tasks(spark, scratch_dir):
    table = spark.range(64).selectExpr("id AS page_id", "'u' AS url", "repeat(cast(id AS string), 900) AS html")
    folder = f"{scratch_dir}/frames"
    index = write_archives(table, folder, frame_bytes=1000)
    records = read_archives(index, folder, frames_per_task=4)
    assert records.select(F.spark_partition_id().alias("task")).distinct().count() == 16
    assert records.count() == 64
    assert read_archives(write_archives(table.limit(0), folder), folder).count() == 0


def test_rules_decide_before_the_model(spark):
    urls = ["http://A.Example.org/es/1?x", "https://example.org/en", "http://org", "no url", None, "http://xorg/", "http://b.net/bad/1#f"]
    urls += [f"http://site{i}.com/page/{i}" for i in range(40)] + [f"http://s{i}.net/bad/{i}?id={i}" for i in range(40)]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string"), RULES).collect()
    got = {r["page_id"]: r for r in rows}
    assert [got[i]["rule"] for i in range(7)] == ["example.org/es/", "org/", None, None, None, None, "net/bad/"]
    assert (got[0]["host"], got[0]["path"]) == ("a.example.org", "/es/1")
    assert (got[2]["host"], got[2]["path"], got[4]["host"]) == ("org", "", "")
    assert {r["verdict"] for r in rows} == {"allow", "block"}


def test_model_agrees_with_rules_it_has_not_seen(spark):
    # Made-up hosts: pages under "ads" are long and full of parameters. Half of the hosts have a rule.
    pages = [(f"http://ads.h{i}.com/x/{n}/{n * 7919}?id={n}&ref={n * 31}&u={i}", "block") for i in range(20) for n in range(10)]
    pages += [(f"http://www.h{i}.com/news/item", "allow") for i in range(20) for n in range(10)]
    rules = {f"{kind}.h{i}.com/": verdict for i in range(10) for kind, verdict in (("ads", "block"), ("www", "allow"))}
    rows = spark.createDataFrame([(i, url) for i, (url, _) in enumerate(pages)], "page_id bigint, url string")
    unseen = judge_urls(rows, rules).where("rule IS NULL").collect()
    assert len(unseen) == 200
    assert sum(r["verdict"] == pages[r["page_id"]][1] for r in unseen) >= 190
    assert judge_urls(rows.limit(0), rules).count() == 0


def test_tool_calls_are_linked_ordered_and_checked(spark):
    tools = {"find": {"properties": {"q": {"type": "string"}, "n": {"type": "integer"}}, "required": ["q"]}}
    rows = [
        (1, 0, "user", "hi", None, None, None, None),
        (1, 5, "assistant", None, "a", "find", '{"q": "x", "n": 2}', None),
        (1, 4, "tool", "found", "a", None, None, None),  # logged before its call
        (1, 3, "assistant", None, "b", "find", '{"n": "2", "z": 1}', "a"),  # needs the result of a
        (1, 9, "tool", "lost", "c", None, None, None),
        (1, 9, "assistant", None, "d", "other", "{", "e"),
        (1, 9, "assistant", None, "e", "other", "{}", "d"),  # d and e need each other
        (None, None, None, None, None, None, None, None),
    ]
    schema = "conv_id bigint, turn bigint, role string, text string, call_id string, name string, arguments string, needs string"
    got = link_tool_calls(spark.createDataFrame(rows, schema), tools).where("conv_id = 1").orderBy("place").collect()
    assert [(r["call_id"], r["role"], r["state"]) for r in got] == [
        (None, "user", None), ("a", "assistant", "linked"), ("a", "tool", "linked"), ("b", "assistant", "unanswered"),
        ("c", "tool", "orphan"), ("d", "assistant", "unanswered"), ("e", "assistant", "unanswered"),
    ]
    errors = {r["call_id"]: r["errors"] for r in got if r["role"] == "assistant"}
    assert errors["a"] == [] and sorted(errors["b"]) == ["n is no integer", "q is missing", "z is unknown"]
    assert errors["d"] == ["arguments are no JSON object"] and errors["e"] == ["unknown tool"]
    assert got[1]["message"] == '{"arguments":{"n":2,"q":"x"},"call_id":"a","name":"find","role":"assistant"}'
    assert got[5]["message"] == '{"arguments":"{","call_id":"d","name":"other","role":"assistant"}'
    assert json.loads(got[2]["message"]) == {"call_id": "a", "content": "found", "role": "tool"}


def test_calls_and_results_of_one_turn_with_one_id(spark):
    schema = "conv_id bigint, turn bigint, role string, text string, call_id string, name string, arguments string, needs string"
    # Chat turns made up for the test: two calls and two results share an id and a turn.
    rows = [(1, 1, "assistant", None, "a", "find", f'{{"q": {i}}}', None) for i in range(2)] + [(1, 2, "tool", t, "a", None, None, None) for t in "xy"]
    messages = spark.createDataFrame(rows, schema)
    states = sorted((r["role"], r["state"]) for r in link_tool_calls(messages, {}).collect())
    assert states == [("assistant", "linked"), ("assistant", "repeated"), ("tool", "linked"), ("tool", "repeated")]
    assert link_tool_calls(messages.limit(0), {}).count() == 0


def test_order_of_long_chains_and_circles(spark):
    chain = [(1, f"c{i}", 1000 - i, f"c{i - 1}" if i else None) for i in range(1000)]  # each was logged before the call it needs
    circle = [(2, "a", 5, "b"), (2, "b", 6, "a"), (2, "c", 7, "a"), (2, "d", 8, "gone"), (2, "e", 3, "d")]
    calls = spark.createDataFrame(chain + circle, "conv_id bigint, call_id string, turn bigint, needs string")
    got = {(r["conv_id"], r["call_id"]): (r["after"], r["depth"]) for r in order_calls(calls).collect()}
    assert got == {(1, f"c{i}"): (1000, i) for i in range(1000)} | {
        (2, "a"): (5, 0), (2, "b"): (6, 0), (2, "c"): (7, 0), (2, "d"): (8, 0), (2, "e"): (8, 1),
    }
