"""Chat records of mixed layouts as turns, and turns as training text.

Records come as JSON, each in the layout of its source.  The nested field paths of a record
make up its shape; the shape's hash, its fingerprint, selects a declarative mapping from
``LAYOUTS``, which turns the record into ``role`` and ``text`` pairs.

The template marks every turn with control strings.  Where a text holds such a string
itself, a backslash before its last character takes away its meaning; a string that already
has backslashes there gets one more, so escaping can always be undone.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE_START, ROLE_END, TURN_END = "[INST]", "[/INST]", "</s>"
CONTROL = r"(</s|\[/?INST)(\\*)([>\]])"
ESCAPED = r"(</s|\[/?INST)(\\*)\\([>\]])"
TRAINED_ROLE = "assistant"
TURNS = "array<struct<role: string, text: string>>"
LONG_RECORD = 10_000_000  # bytes; well below what Spark's variant type can hold
JSON_STRING = r'"(?:[^"\\\x00-\x1F]++|\\(?:["\\/bfnrt]|u[0-9A-Fa-f]{4}))*+"'
JSON_PLAIN = r"(?:-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+|true|false|null)(?=[\s,}\]])"
BEFORE_VALUE = rf'[^"\w-]*+(?:{JSON_STRING}\s*+:[^"\w-]*+)*+'
WHOLE_TEXTS = "map('maxStringLen', '2147483647')"  # by default a longer text makes a record null


@dataclass(frozen=True)
class Layout:
    """How to read one layout: a record's fields, their types, and SQL that makes turns.

    ``example`` shows the fields: nested dictionaries and lists with ``None`` for values.
    """

    name: str
    example: object
    schema: str
    turns: str


LAYOUTS = [
    Layout(
        "messages",
        {"messages": [{"role": None, "content": None}]},
        "messages array<struct<role: string, content: string>>",
        "transform(r.messages, m -> struct(m.role AS role, m.content AS text))",
    ),
    Layout(
        "numbered rows",
        {"turns": [{"turn": None, "role": None, "text": None}]},
        "turns array<struct<turn: long, role: string, text: string>>",
        "transform(sort_array(r.turns), m -> struct(m.role AS role, m.text AS text))",
    ),
    Layout(
        "speakers",
        {"conversations": [{"from": None, "value": None}]},
        "conversations array<struct<`from`: string, value: string>>",
        "transform(r.conversations, m -> struct(CASE m.`from` WHEN 'human' THEN 'user' "
        "WHEN 'gpt' THEN 'assistant' ELSE m.`from` END AS role, m.value AS text))",
    ),
    Layout(
        "instruction",
        {"instruction": None, "output": None},
        "instruction string, output string",
        "array(struct('user' AS role, r.instruction AS text), struct('assistant' AS role, r.output AS text))",
    ),
    Layout(
        "instruction with input",
        {"instruction": None, "input": None, "output": None},
        "instruction string, input string, output string",
        "array(struct('user' AS role, concat_ws('\\n', r.instruction, nullif(r.input, '')) AS text), "
        "struct('assistant' AS role, r.output AS text))",
    ),
    Layout(
        "prompt",
        {"prompt": None, "response": None},
        "prompt string, response string",
        "array(struct('user' AS role, r.prompt AS text), struct('assistant' AS role, r.response AS text))",
    ),
]


def shape(example: object) -> str:
    """The nested field paths of an example, written as Spark describes a record's schema."""
    if isinstance(example, dict):
        return "OBJECT<" + ", ".join(f"{k}: {shape(v)}" for k, v in sorted(example.items())) + ">"
    if isinstance(example, list):
        return "ARRAY<" + shape(example[0]) + ">"
    return ""


def outline(record: Column) -> Column:
    """A short JSON text of the same shape: empty plain values, equal neighbours only once.

    From the first fault on, a broken text stays as it is, and so stays broken.
    """
    emptied = F.regexp_replace(record, rf"\G({BEFORE_VALUE})(?:{JSON_STRING}|{JSON_PLAIN})", '$1""')
    return F.regexp_replace(emptied, r'(\{"[^{}\[\]]*+\})(?:\s*+,\s*+\1)++', "$1")


def record_shape(record: Column) -> Column:
    """The shape of a JSON text: its schema without the types of plain values.

    Spark's variant type holds neither very long texts nor very long records, so those are
    known by their outline.
    """
    short = F.when(F.octet_length(record) > LONG_RECORD, outline(record)).otherwise(record)
    schema = F.schema_of_variant(F.try_parse_json(short))
    return F.regexp_replace(schema, r"(?<=[:<] ?)(?!OBJECT|ARRAY)[A-Z_]+(\(\d+, ?\d+\))?(?=[,>])", "")


def canonical_turns(records: DataFrame, record: str = "record", layouts: list[Layout] = LAYOUTS) -> DataFrame:
    """Add ``layout`` (its name) and ``turns`` (role and text pairs) to JSON records.

    Both are null for records that are null, broken or of an unknown layout, so that these
    can be counted and a mapping added.  Null roles and texts become empty.  Columns of
    those names are replaced.
    """
    fingerprint, layout, turns = F.col("_fingerprint"), F.lit(None), F.lit(None).cast(TURNS)
    for known in layouts:
        own = fingerprint == F.xxhash64(F.lit(shape(known.example)))
        read = F.expr(f"transform(array(from_json({record}, '{known.schema}', {WHOLE_TEXTS})), r -> {known.turns})[0]")
        layout, turns = F.when(own, F.lit(known.name)).otherwise(layout), F.when(own, read).otherwise(turns)
    filled = F.transform(turns, lambda t: F.struct(_filled(t.role).alias("role"), _filled(t.text).alias("text")))
    marked = records.withColumn("_fingerprint", F.xxhash64(record_shape(F.col(record))))
    return marked.withColumns({"layout": layout, "turns": filled}).drop("_fingerprint")


def _filled(value: Column) -> Column:
    return F.coalesce(value, F.lit(""))


def escaped(text: Column) -> Column:
    """Take away the meaning of control strings in a text."""
    return F.regexp_replace(text, CONTROL, r"$1$2\\$3")


def unescaped(text: Column) -> Column:
    """The text as it was before escaping."""
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def format_turns(chats: DataFrame, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """Add ``segments`` and ``formatted``, the training text, to rows with ``turns``.

    ``formatted`` is the segments joined.  A segment has ``text`` and ``trained``: the loss
    mask, true for what the trained role says and false for marks and other roles.  Both are
    null where ``turns`` is.
    """

    def parts(turn: Column) -> Column:
        def part(text: Column, trained: Column) -> Column:
            return F.struct(text.alias("text"), trained.alias("trained"))

        head = F.concat(F.lit(ROLE_START), escaped(turn.role), F.lit(ROLE_END))
        return F.array(
            part(head, F.lit(False)),
            part(escaped(turn.text), turn.role == trained_role),
            part(F.lit(TURN_END), F.lit(False)),
        )

    cut = chats.withColumn("segments", F.flatten(F.transform("turns", parts)))
    return cut.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s.text), ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a training text, with roles and texts as they were."""

    def turn(part: Column) -> Column:
        head = F.substring_index(part, ROLE_END, 1)
        role = F.substring(head, len(ROLE_START) + 1, 2**31 - 1)
        text = F.substring_index(part, ROLE_END, -1)
        return F.struct(unescaped(role).alias("role"), unescaped(text).alias("text"))

    parts = F.split(formatted, TURN_END)  # what follows the last mark is empty
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, in order, as it was before escaping."""
    trained = F.filter(segments, lambda s: s.trained)
    return F.array_join(F.transform(trained, lambda s: unescaped(s.text)), "")


def format_digests(records: DataFrame, key: str) -> DataFrame:
    """Format JSON records, read the result back and return its counts and digests.

    Returns ``key``, ``n_turns``, ``turns_sha256`` (over role, line end, text, line end of
    each turn), ``loss_chars`` and ``loss_sha256`` (of all text under the loss mask) and
    ``formatted_chars``.
    """
    chats = format_turns(canonical_turns(records))
    back = chats.select(
        key, "formatted", read_turns(F.col("formatted")).alias("turns"), trained_text(F.col("segments")).alias("loss")
    )
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return back.select(
        key,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
