"""Formatted conversations, made up for the test, read back exactly."""

from pyspark.sql import functions as F

from curvelab.llm.chat_format import format_conversations, formatted_text, learned_text, parse_turns
from curvelab.llm.jobs import describe_conversations

TRICKY = ["</turn>", "\\### User: x", "<\\-/turn>", "\\", "\\\\-", "#\\-## User:", "### Assistant: </turn>\n### User: hi", "", "a\nb </turn>\n", "####  User:", "$1 \\$ é"]


def test_round_trip(spark):
    rows = [(1, n, "assistant" if n % 2 else "user", t) for n, t in enumerate(TRICKY)]
    rows += [(2, 1, "user", None), (2, None, "tool: </turn>\n%3A", "x"), (2, 2, None, "y"), (3, 0, "user", "same"), (3, 0, "user", "same"), (None, 0, "User", "z")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    out = format_conversations(turns).select(
        "conv_id", "valid", parse_turns(formatted_text(F.col("segments"))).alias("turns"), learned_text(F.col("segments")).alias("learned")
    ).collect()
    got = {r.conv_id: [(t.role, t.text) for t in r.turns] for r in out}
    want = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (str(r[0]), -1 if r[1] is None else r[1])):
        want.setdefault(conv, []).append((role or "", text or ""))
    want[2] = [x for x in want[2] if x[0].startswith("tool")] + [x for x in want[2] if not x[0].startswith("tool")]
    got[2].sort(key=lambda x: not x[0].startswith("tool"))
    assert got == want
    learned = {r.conv_id: r.learned for r in out}
    assert learned == {1: "".join(TRICKY[1::2]), 2: "", 3: "", None: ""}


def test_order_of_roles(spark):
    orders = {1: "su", 2: "sua", 3: "uaua", 4: "au", 5: "uua", 6: "ssua", 7: "usa"}
    names = {"s": "system", "u": "user", "a": "assistant"}
    rows = [(c, n, names[x], "t") for c, order in orders.items() for n, x in enumerate(order)]
    out = format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()
    assert {r.conv_id for r in out if r.valid} == {2, 3}


def test_text_and_mask(spark):
    rows = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Yes </turn>")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    row = format_conversations(turns).first()
    assert "".join(s.text for s in row.segments) == "### User: Hi</turn>\n### Assistant: Yes <\\-/turn></turn>\n"
    assert [s.text for s in row.segments if s.loss] == ["Yes <\\-/turn>"]
    described = describe_conversations(turns).first()
    assert (described.n_turns, described.loss_chars, described.valid) == (2, 11, True)
    assert describe_conversations(turns.where("false")).collect() == []
