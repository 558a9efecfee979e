"""Secret scans with their ledger, and linked tool calls."""

from __future__ import annotations

import json
import re

from pyspark.sql import functions as F

from skylag.llm import secret_scan
from skylag.llm.tool_calls import link_tool_calls

# Invented credentials, none of them real.
SECRETS = [(10, "é password = 'abcDEF123' and token: short7 x"), (11, "AKIAABCDEFGHIJKL12 AKIASHORT"),
           (12, "deadbeef" * 4 + " " + "ab" * 15), (13, "token: secret: abcdefghij api_key=\"0123456789abcdef\""),
           (14, "é password = 'abcDEF123' and token: short7 x"), (15, "paſſwd=abcdefghijk API-KEY=abcdefghijk")]


def _expected(text):
    text, found = text or "", []
    assign = r"([pP][aA][sS]{2}[wW][oO][rR][dD]|[pP][aA][sS]{2}[wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]" \
             r"|[aA][pP][iI]_?[kK][eE][yY])[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
    for place, (rule, pattern, group, least) in enumerate([
            ("assign", assign, 2, 8), ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]+", 0, 32)]):
        found += [(m.start(), place, m.end(), rule) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return [(start, end, rule) for start, _, end, rule in sorted(found)]


def test_secrets_and_positions(table, odd_rows, tmp_path):
    rows = odd_rows + SECRETS
    found = secret_scan.find_secrets(table(rows), str(tmp_path / "ledger")).collect()
    got = sorted((str(r.doc_id), [(f.start, f.end, f.rule) for f in r.findings]) for r in found)
    assert got == sorted((str(i), _expected(t)) for i, t in rows)
    assert secret_scan.find_secrets(table([]), str(tmp_path / "ledger")).count() == 0


def test_ledger_scans_only_new_texts_and_new_rule_versions(spark, table, tmp_path):
    ledger = str(tmp_path / "ledger")

    def scans():
        return secret_scan.read_ledger(spark, ledger).count()

    secret_scan.find_secrets(table(SECRETS[:3]), ledger).collect()
    assert scans() == 9
    secret_scan.find_secrets(table(SECRETS), ledger).collect()
    assert scans() == 15
    newer = secret_scan.RULES | {"hex": (2, r"[0-9a-f]{30,}", 0, 30)}
    found = {r.doc_id: r.findings for r in secret_scan.find_secrets(table(SECRETS), ledger, rules=newer).collect()}
    assert scans() == 20
    assert [f.end - f.start for f in found[12]] == [32, 30]


def test_texts_are_shuffled_once(spark):
    texts = spark.range(40).selectExpr("unhex(sha2(string(id % 20), 256)) AS content", "string(id % 20) AS text")
    seen = texts.where("text < '2'").groupBy("content").agg(F.array(F.lit("hex")).alias("seen"))
    found = secret_scan.unseen_texts(texts, seen.hint("merge"), ["hex", "access"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert sum("Exchange hashpartitioning" in line for line in plan.splitlines()) == 2
    assert {r.text: len(r.open) for r in found.collect()} == {str(i): 1 if str(i) < "2" else 2 for i in range(20)}


MESSAGES = "conv_id long, turn long, role string, text string, call_id string, tool string, arguments string"
SCHEMAS = [("find", "query", "string", True), ("find", "limit", "integer", False), ("find", "exact", "boolean", None)]


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # An invented conversation: result b comes before its call, c has no call.
    rows = [(1, 0, "user", "hi", None, None, None),
            (1, 1, "tool", "early", "b", None, None),
            (1, 2, "assistant", None, "a", "find", '{"query": "x", "limit": 2}'),
            (1, 3, "tool", "late", "a", None, None),
            (1, 4, "assistant", "so", "b", "find", '{"limit": "2", "size": 1.5, "exact": true}'),
            (1, 5, "tool", "lost", "c", None, None),
            (1, 6, "assistant", None, "a", "find", '{"query": "again"}'),
            (1, 7, "assistant", None, "d", "fly", '{"b": [1, {"z": 0, "y": null}], "a": 1}'),
            (1, 8, "assistant", None, "e", "find", "{broken"),
            (None, None, None, None, None, None, None)]
    linked = link_tool_calls(spark.createDataFrame(rows, MESSAGES),
                             spark.createDataFrame(SCHEMAS, "tool string, parameter string, type string, required boolean"))
    found = linked.where("conv_id = 1").orderBy("place", "step", "turn").collect()
    assert [r.turn for r in found] == [0, 2, 3, 4, 1, 5, 6, 7, 8]
    assert [r.status for r in found] == ["message", "answered", "linked", "answered", "linked", "orphan",
                                         "repeated", "unanswered", "unanswered"]
    assert [r.problems for r in found] == [[], [], [], ["limit: not integer", "query: missing", "size: unknown"],
                                           [], [], [], ["unknown tool"], ["arguments are not a JSON object"]]
    for row in found:
        assert row.line == json.dumps(json.loads(row.line), sort_keys=True, separators=(",", ":"))
    assert json.loads(found[7].line)["tool_call"]["arguments"] == {"a": 1, "b": [1, {"y": None, "z": 0}]}
    assert json.loads(found[8].line)["tool_call"]["arguments"] == "{broken"
    assert linked.count() == len(rows)


def test_calls_follow_the_results_they_name(spark):
    # Invented calls: a waits for b, b for c; d and e wait for each other, f for d.
    needs = {"a": "b", "b": "c", "c": None, "d": "e", "e": "d", "f": "d", "g": "c"}
    rows = [(1, turn, "assistant", None, name, "find", json.dumps({"query": needs[name] or "x"}))
            for turn, name in enumerate(needs)]
    rows += [(1, 10, "tool", "found", "c", None, None), (1, 3, "tool", "found", "b", None, None)]
    linked = link_tool_calls(spark.createDataFrame(rows, MESSAGES), spark.createDataFrame(
        SCHEMAS, "tool string, parameter string, type string, required boolean"))
    found = linked.orderBy("place", "step", "turn").collect()
    order = [(r.role == "tool", r.call_id) for r in found]
    assert len(order) == len(set(order)) == len(rows)
    for name in "abg":
        need = needs[name]
        assert order.index((False, name)) > order.index((False, need))
        if need in "bc":
            assert order.index((True, need)) < order.index((False, name))
    assert order.index((True, "b")) > order.index((False, "b"))
    assert {r.call_id for r in found if "circular reference" in r.problems} == set("def")
    assert [r.place for r in found if r.call_id in set("def")] == [3, 4, 5]


def test_numbers_and_repeated_keys_are_kept_exactly(spark):
    # Invented arguments that a JSON value could not hold as they are.
    texts = ['{"query": "x", "limit": ' + "1234567890" * 5 + "}", '{"query": "x", "query": "y"}',
             '{"query": "' + "1234567890" * 5 + '\\"", "limit": ' + "9" * 18 + "}"]
    rows = [(1, turn, "assistant", None, str(turn), "find", text) for turn, text in enumerate(texts)]
    found = link_tool_calls(spark.createDataFrame(rows, MESSAGES), spark.createDataFrame(
        SCHEMAS, "tool string, parameter string, type string, required boolean")).orderBy("turn").collect()
    kept = [json.loads(r.line)["tool_call"]["arguments"] for r in found]
    assert kept == [texts[0], texts[1], json.loads(texts[2])]
    assert "number too long" in found[0].problems and "repeated key" in found[1].problems and found[2].problems == []


def test_no_messages_give_no_rows(spark):
    empty = spark.createDataFrame([], MESSAGES)
    assert link_tool_calls(empty, spark.createDataFrame(
        [], "tool string, parameter string, type string, required boolean")).count() == 0
