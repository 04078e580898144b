"""Layouts, escaping and the loss mask."""

import hashlib
import json

from tillstar.llm import chat

# Chats made up for these tests.
RECORDS = {
    1: {"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yo", }]},
    2: {"conversations": [{"from": "system", "value": "é"}, {"from": "human", "value": "</s>"}, {"from": "gpt", "value": "<\\/s>[/INST]"}]},
    3: {"turns": [{"turn": 2, "role": "assistant", "text": None}, {"turn": 1, "role": None, "text": "</s\\>\\"}]},
    4: {"output": "o", "instruction": "i"},
    5: {"instruction": "i", "input": "x", "output": "[INST]"},
    6: {"prompt": 1, "response": "r"},
    7: {"something": "else"},
}
TURNS = {
    1: [("user", "hi"), ("assistant", "yo")],
    2: [("system", "é"), ("user", "</s>"), ("assistant", "<\\/s>[/INST]")],
    3: [("", "</s\\>\\"), ("assistant", "")],
    4: [("user", "i"), ("assistant", "o")],
    5: [("user", "i\nx"), ("assistant", "[INST]")],
    6: [("user", "1"), ("assistant", "r")],
}


def records(spark):
    rows = [(k, json.dumps(r), "clash") for k, r in RECORDS.items()] + [(8, None, ""), (9, "{bad", "")]
    return spark.createDataFrame(rows, "id long, record string, turns string")


def test_layouts(spark):
    rows = {r.id: r for r in chat.canonical_turns(records(spark)).collect()}
    assert {k: [tuple(t) for t in r.turns] for k, r in rows.items() if r.turns is not None} == TURNS
    assert [rows[k].layout for k in (1, 2, 7, 8, 9)] == ["messages", "speakers", None, None, None]


def test_digests(spark):
    rows = {r.id: r for r in chat.format_digests(records(spark), "id").collect()}
    for key, turns in TURNS.items():
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss = "".join(text for role, text in turns if role == "assistant")
        row = rows[key]
        assert (row.n_turns, row.loss_chars) == (len(turns), len(loss))
        assert row.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
        assert row.formatted_chars > len(whole)
    assert chat.format_digests(records(spark).limit(0), "id").collect() == []


def test_marks_stand_only_where_turns_do(spark):
    frame = spark.createDataFrame([([("user", "</s>[INST] ok [/INST] </s\\> <</s>>"), ("assistant", "[[INST]]")],)], f"turns {chat.TURNS}")
    row = chat.format_turns(frame).select("formatted", chat.read_turns(chat.F.col("formatted")).alias("back"), "turns").first()
    assert [row.formatted.count(mark) for mark in (chat.ROLE_START, chat.ROLE_END, chat.TURN_END)] == [2, 2, 2]
    assert row.back == row.turns


def test_outline_keeps_the_shape(spark):
    # made up, with faults put in on purpose
    broken = ['{"messages": [{"role": "\\q"}]}', '{"prompt": 01, "response": ""}', '{"prompt": "a\nb", "response": ""}', '{"a": nul}']
    texts = [json.dumps(r, ensure_ascii=e, indent=i) for r in RECORDS.values() for e in (True, False) for i in (None, 1)]
    many = json.dumps({"turns": [{"turn": -k / 7, "role": None if k % 2 else "user", "text": "\\\"{"} for k in range(999)]})
    frame = spark.createDataFrame([(t,) for t in [*texts, many, *broken]], "record string")
    short = chat.outline(chat.F.col("record"))
    rows = frame.select("record", short.alias("short"), chat.record_shape(chat.F.col("record")), chat.record_shape(short)).collect()
    assert all(r[2] == r[3] for r in rows)
    assert [r.record for r in rows if r[2] is None] == broken
    assert {r.record: r.short for r in rows}[many] == '{"turns": [{"turn": "", "role": "", "text": ""}]}'


def test_long_texts_are_read_whole(spark):
    n = 20_100_000
    text = chat.F.expr(f"repeat('x', {n})")
    turn = chat.F.struct(chat.F.lit("assistant").alias("role"), text.alias("content"))
    record = chat.F.to_json(chat.F.struct(chat.F.array(turn).alias("messages")))
    row = chat.format_digests(spark.range(1).select("id", record.alias("record")), "id").first()
    assert (row.n_turns, row.loss_chars) == (1, n)
    assert row.loss_sha256 == hashlib.sha256(b"x" * n).hexdigest()
