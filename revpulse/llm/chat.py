"""Chat transcripts of differing layouts, brought to turns and written with one template.

A table's layout is recognised by the fingerprint of its nested field paths: the paths that any
known layout uses are sorted and hashed, and the hash selects a declared mapping to canonical
turns (role and text). Other fields do not matter and may have any name: if they belong to another
layout, the first declared layout whose fields are all present holds. A text column ``system`` opens
the conversations of any layout that have no system turn of their own.

The template marks a turn as ``<|turn|>role``, a line end, the text and ``<|end|>``. Inside roles and
texts every ``<`` is written ``<0`` and, in roles, every line end ``<1``, so no text can forge a mark and
``unescape`` gives back the exact text. Everything here is DataFrame functions.

Null texts and roles are empty; a null turn number sorts first, and turns with equal numbers
are ordered by role and text. A conversation without turns is an empty string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END, LEARN_ROLE = "<|turn|>", "<|end|>", "assistant"


def field_paths(kind: T.DataType, at: str = "") -> set[str]:
    """Paths of all leaf fields; ``[]`` stands for the elements of an array."""
    if isinstance(kind, T.StructType):
        return {p for f in kind.fields for p in field_paths(f.dataType, f"{at}.{f.name}" if at else f.name)}
    return field_paths(kind.elementType, f"{at}[]") if isinstance(kind, T.ArrayType) else {at}


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def _turn(role: str | Column, text: str) -> Column:
    return F.struct((F.lit(role) if isinstance(role, str) else role).alias("role"), F.col(text).alias("text"))


def _given(text: str, role: str = "user") -> Column:
    """One turn, or none where the text is null or empty."""
    return F.when(F.length(text) > 0, F.array(_turn(role, text)))


def _joined(*parts: Column) -> Column:
    none = F.array().cast("array<struct<role:string,text:string>>")
    return F.concat(*[F.coalesce(p, none) for p in parts])


def _messages(array: str, role: str, text: str, roles: dict[str, str] | None = None) -> Column:
    def turn(m: Column) -> Column:
        name = m[role]
        for own, ours in (roles or {}).items():
            name = F.when(m[role] == own, ours).otherwise(name)
        return F.struct(name.alias("role"), m[text].alias("text"))
    return F.transform(array, turn)


#: Field paths of each known layout, and its turns. Layouts with one row for each turn give None.
#: Whole conversations come before single exchanges, and a layout before those with fewer of its fields.
LAYOUTS: list[tuple[set[str], Callable[[], Column] | None]] = [
    ({"conv_id", "turn", "role", "text"}, None),
    ({"messages[].role", "messages[].content"}, lambda: _messages("messages", "role", "content")),
    ({"conversations[].from", "conversations[].value"},
     lambda: _messages("conversations", "from", "value", {"human": "user", "gpt": "assistant"})),
    ({"instruction", "input", "output"}, lambda: _joined(
        F.array(F.struct(F.lit("user").alias("role"), F.concat_ws("\n\n", F.col("instruction"), F.when(F.length("input") > 0, F.col("input"))).alias("text"))),
        F.array(_turn("assistant", "output")))),
    ({"instruction", "output"}, lambda: _joined(_given("instruction"), F.array(_turn("assistant", "output")))),
    ({"prompt", "response"}, lambda: _joined(_given("prompt"), F.array(_turn("assistant", "response")))),
]
MAPPINGS = {fingerprint(paths): turns for paths, turns in LAYOUTS}
KNOWN_PATHS = set().union(*(paths for paths, _ in LAYOUTS))


def turns_of(table: DataFrame, key: str = "conv_id") -> DataFrame:
    """(key, turns) for each conversation of a table in any known layout.

    Raises ``ValueError`` for a layout that no mapping fits."""
    given = field_paths(table.schema)
    paths = given & KNOWN_PATHS
    found = fingerprint(paths if "turn" in paths else paths - {"conv_id", "role", "text"})
    if found not in MAPPINGS:
        found = next((fingerprint(layout) for layout, _ in LAYOUTS if layout <= paths), None)
    if found is None:
        raise ValueError(f"no mapping for the fields {sorted(given)}")
    turns, has_system = MAPPINGS[found], ("system", "string") in table.dtypes
    if turns is not None:
        out = table.select(F.col(key), turns().alias("turns"), *(["system"] if has_system else []))
    else:
        rows = F.transform(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))), lambda r: F.struct(r.role.alias("role"), r.text.alias("text")))
        out = table.groupBy(key).agg(rows.alias("turns"), *([F.max("system").alias("system")] if has_system else []))
    if not has_system:
        return out
    own = F.coalesce(F.exists("turns", lambda t: t.role == "system"), F.lit(False))
    return out.select(key, F.when(own, F.col("turns")).otherwise(_joined(_given("system", "system"), F.col("turns"))).alias("turns"))


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<"), F.lit("<0"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<1"), F.lit("\n")), F.lit("<0"), F.lit("<"))


def formatted(turns: Column) -> Column:
    """Struct of the template's ``segments`` (text, and whether the loss counts there) and their
    concatenation ``text``. The loss counts on exactly the assistant's texts."""
    def piece(text: Column, learn: Column) -> Column:
        return F.struct(text.alias("text"), learn.alias("learn"))

    def parts(turn: Column) -> Column:
        role = F.coalesce(turn.role, F.lit(""))
        head = F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit("<1")), F.lit("\n"))
        return F.array(piece(head, F.lit(False)), piece(escape(F.coalesce(turn.text, F.lit(""))), role == LEARN_ROLE), piece(F.lit(END), F.lit(False)))

    segments = F.flatten(F.transform(turns, parts))
    return F.struct(segments.alias("segments"), F.array_join(F.transform(segments, lambda s: s.text), "").alias("text"))


def read_back(text: Column) -> Column:
    """The turns of a formatted conversation."""
    pieces = F.split(text, r"<\|turn\|>")

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        cut = F.length(role)
        body = piece.substr(cut + 2, F.length(piece) - cut - 1 - len(END))
        return F.struct(unescape(role).alias("role"), F.replace(body, F.lit("<0"), F.lit("<")).alias("text"))

    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), turn)


def learnt_text(segments: Column) -> Column:
    """All text that the loss counts on, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.learn), lambda s: F.replace(s.text, F.lit("<0"), F.lit("<"))), "")
