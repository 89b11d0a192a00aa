"""Bring chat records of many layouts into one template, with a loss mask.

A record's layout is known by its fingerprint: a hash of the nested field
paths that it fills.  Each known fingerprint selects a declared mapping to
canonical turns (role and text), which the template then marks.  Everything
here is built from column functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

HEADER, HEADER_END, TURN_END = "### ", ":\n", "</turn>\n"
LOSS_ROLE = "assistant"

# Filled field paths of each known layout, and its turns: (role, text path) for
# records of one exchange, or (list, role field, text field) for message lists.
LAYOUTS: tuple[tuple[frozenset, tuple], ...] = (
    (frozenset({"role", "text"}), (("=role", "text"),)),
    (frozenset({"role", "content"}), (("=role", "content"),)),
    (frozenset({"prompt", "response"}), (("user", "prompt"), ("assistant", "response"))),
    (frozenset({"prompt", "completion"}), (("user", "prompt"), ("assistant", "completion"))),
    (frozenset({"question", "answer"}), (("user", "question"), ("assistant", "answer"))),
    (frozenset({"instruction", "output"}), (("user", "instruction"), ("assistant", "output"))),
    (
        frozenset({"instruction", "input", "output"}),
        (("user", "instruction"), ("user", "input"), ("assistant", "output")),
    ),
    (frozenset({"messages[].role", "messages[].content"}), ("messages", "role", "content")),
    (frozenset({"conversations[].from", "conversations[].value"}), ("conversations", "from", "value")),
)
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

_KNOWN_PATHS = sorted(set().union(*[paths for paths, _ in LAYOUTS]))


def field_paths(schema: StructType, prefix: str = "") -> dict[str, str]:
    """Nested paths of a schema and the column each one stands in; ``[]`` marks a list."""
    found = {}
    for f in schema.fields:
        path, kind = prefix + f.name, f.dataType
        if isinstance(kind, ArrayType):
            path, kind = path + "[]", kind.elementType
        if isinstance(kind, StructType):
            found |= {p: f.name if not prefix else c for p, c in field_paths(kind, path + ".").items()}
        else:
            found[path] = f.name
    return found


def layout_fingerprint(paths: Sequence[str] | Column) -> Column:
    """The hash of a set of field paths (sorted, or a column that holds them joined)."""
    return F.xxhash64(paths if isinstance(paths, Column) else F.lit(",".join(sorted(paths))))


def canonical_turns(records: DataFrame) -> Column:
    """The turns of each record, as array<struct<role, text>>, by the fingerprint of its filled paths.

    Columns that belong to no known layout are ignored.  A record whose filled
    paths match no layout has no turns.  A null text within a turn is empty.
    """
    there = field_paths(records.schema)
    known = [p for p in _KNOWN_PATHS if p in there]
    filled = F.concat_ws(",", *[F.when(F.col(f"`{p.split('[]')[0]}`").isNotNull(), F.lit(p)) for p in known])
    own = layout_fingerprint(filled)

    def turn(role: Column, text: Column) -> Column:
        return F.struct(role.cast("string").alias("role"), F.coalesce(text.cast("string"), F.lit("")).alias("text"))

    def listed(items: str, role: str, text: str) -> Column:
        named = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
        return F.transform(F.col(items), lambda m: turn(F.coalesce(named[m[role]], m[role], F.lit("")), m[text]))

    out = F.lit(None).cast("array<struct<role:string,text:string>>")
    for paths, mapping in LAYOUTS:
        if not paths <= there.keys():
            continue
        if isinstance(mapping[0], str):
            turns = listed(*mapping)
        else:
            turns = F.array(*[turn(F.col(r[1:]) if r[0] == "=" else F.lit(r), F.col(t)) for r, t in mapping])
        out = F.when(own == layout_fingerprint(list(paths)), turns).otherwise(out)
    return F.coalesce(out, F.array().cast("array<struct<role:string,text:string>>"))


def escape(text: Column) -> Column:
    """Break up control strings with backslashes, so that the template's marks stand only where it sets them."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    text = F.replace(text, F.lit("##"), F.lit("#\\#"))
    text = F.replace(text, F.lit(HEADER_END), F.lit(":\\\n"))
    return F.replace(text, F.lit("</"), F.lit("<\\/"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, key: str, order: str, role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation: ``key`` and ``segments``, its formatted text in pieces.

    A segment has ``text`` and ``loss``: whether the model learns to write it (the
    assistant's texts only).  The segments' texts in order are the formatted
    conversation.  Turns are ordered by ``order``, then role and text; repeated rows
    are repeated turns, and a null role is empty.
    """
    role_text, body = F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    rows = turns.select(F.col(key), F.struct(F.col(order).alias("at"), role_text.alias("role"), body.alias("text")).alias("_turn"))
    grouped = rows.groupBy(key).agg(F.array_sort(F.collect_list("_turn")).alias("_turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def marked(t: Column) -> Column:
        return F.array(
            segment(F.concat(F.lit(HEADER), escape(t["role"]), F.lit(HEADER_END)), F.lit(False)),
            segment(escape(t["text"]), t["role"] == LOSS_ROLE),
            segment(F.lit(TURN_END), F.lit(False)),
        )

    return grouped.select(key, F.flatten(F.transform("_turns", marked)).alias("segments"))


def formatted_text(segments: Column) -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column) -> Column:
    """The turns (role and text) of a formatted conversation, as they were before formatting."""

    def turn(part: Column) -> Column:
        end = F.instr(part, HEADER_END)
        role = F.substr(part, F.lit(len(HEADER) + 1), end - len(HEADER) - 1)
        return F.struct(unescape(role).alias("role"), unescape(F.substr(part, end + len(HEADER_END))).alias("text"))

    parts = F.split(formatted, TURN_END)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return unescape(F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: s["text"]), ""))
