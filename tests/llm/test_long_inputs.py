"""Operators on inputs with very many matches or links.

All texts, chats and credentials are made up for the tests."""

import json
import random

from pyspark.sql import functions as F

from airtime.llm import secrets, tool_calls


def test_a_text_with_a_hundred_thousand_secrets(spark):
    rng = random.Random(1)
    tokens = [f"{rng.getrandbits(96):024x}" if k % 3 else f"token={rng.getrandbits(40):010x}" for k in range(100_000)]
    text = " é ".join(tokens)
    frame = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = secrets.with_secrets(frame, [0.0] * 96 * 96).withColumn("masked", secrets.redacted(F.col("text"), F.col("secrets")))
    (row,) = found.collect()
    assert [text[s["start"] : s["end"]] for s in row["secrets"]] == tokens
    assert row["masked"] == " é ".join(["[secret]"] * len(tokens))


def test_masks_cover_spans_that_overlap_across_blocks(spark):
    rng = random.Random(2)
    text = "".join(rng.choice("abcé") for _ in range(9000))
    spans = sorted((start, start + rng.choice([1, 3, 40, 2500])) for start in rng.sample(range(8000), 700))
    schema = "text string, spans array<struct<start: int, end: int>>"
    (row,) = spark.createDataFrame([(text, spans)], schema).select(secrets.redacted(F.col("text"), F.col("spans"), "#")).collect()
    want, at = "", 0
    for start, end in spans:
        if start >= at:
            want += text[at:start] + "#"
        at = max(at, end)
    assert row[0] == want + text[at:]


def steps_one_by_one(calls):
    """Each call's step, by looking at all calls again and again."""
    steps = {}
    while True:
        ready = {i: max([steps[j] + 1 for j in after], default=0) for i, after in calls.items() if i not in steps and all(j in steps for j in after)}
        if not ready:
            return steps
        steps |= ready


def test_long_chains_of_calls_and_any_other_order(spark):
    rng = random.Random(3)
    chats = [{str(k): [str(k - 1)] if k else [] for k in range(1000)}]
    for _ in range(12):
        n = rng.randint(2, 14)
        chats.append({str(k): [str(j) for j in rng.sample(range(n + 1), rng.choice([0, 1, 1, 1, 2])) if j < k or rng.random() < 0.1] for k in range(n)})
    turns = []
    for chat, calls in enumerate(chats):
        made = [{"id": i, "name": "add", "arguments": "{}", "after": after} for i, after in calls.items()]
        turns.append((chat, 0, "assistant", json.dumps({"tool_calls": made})))
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    found = tool_calls.ordered(tool_calls.tool_calls(frame)).collect()
    for chat, calls in enumerate(chats):
        steps = steps_one_by_one(calls)
        assert {r["call_id"]: r["step"] for r in found if r["conv_id"] == chat} == {i: steps.get(i) for i in calls}
