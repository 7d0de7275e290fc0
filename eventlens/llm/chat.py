"""Conversations of any known layout as canonical turns, and as training text."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

#: Strings that steer common chat templates; inside texts they must not count as such.
CONTROL = ["<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
START, BREAK, END = "<|im_start|>", "\n", "<|im_end|>\n"

#: For each layout: its field paths, and the turns they hold, as (role, text path)
#: or, for a list of messages, (list, role field, text field).
LAYOUTS = [
    (["messages[].role", "messages[].content"], ("messages", "role", "content")),
    (["messages[].role", "messages[].text"], ("messages", "role", "text")),
    (["conversations[].from", "conversations[].value"], ("conversations", "from", "value")),
    (["prompt", "completion"], [("user", "prompt"), ("assistant", "completion")]),
    (["prompt", "response"], [("user", "prompt"), ("assistant", "response")]),
    (["system", "prompt", "response"], [("system", "system"), ("user", "prompt"), ("assistant", "response")]),
    (["instruction", "output"], [("user", "instruction"), ("assistant", "output")]),
    (["instruction", "input", "output"], [("user", ["instruction", "input"]), ("assistant", "output")]),
    (["question", "answer"], [("user", "question"), ("assistant", "answer")]),
]

#: Names that layouts use for the two common roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

_FIELDS = {path for paths, _ in LAYOUTS for path in paths}


def field_paths(kind: DataType, before: str = "") -> Iterator[str]:
    """The paths of all plain fields of a schema, lists marked by ``[]``."""
    if isinstance(kind, StructType):
        for field in kind.fields:
            yield from field_paths(field.dataType, f"{before}.{field.name}" if before else field.name)
    elif isinstance(kind, ArrayType):
        yield from field_paths(kind.elementType, f"{before}[]")
    else:
        yield before


def layout_fingerprint(paths: Iterator[str] | list[str]) -> str:
    """A hash of the field paths that any layout knows, whatever their order and the other columns."""
    return hashlib.sha256("\n".join(sorted(_FIELDS.intersection(paths))).encode()).hexdigest()


MAPPINGS = {layout_fingerprint(paths): turns for paths, turns in LAYOUTS}


def canonical_turns(records: DataFrame) -> DataFrame:
    """Add ``turns``, an array of ``role, text``, to records of any known layout.

    The fingerprint of the records' field paths selects the mapping. Columns
    that no layout uses stay and don't matter; an unknown layout raises an
    error that lists the paths. Null texts become empty, null lists have no
    turns, and an empty ``system`` or ``input`` adds nothing.
    """
    paths = list(field_paths(records.schema))
    mapping = MAPPINGS.get(layout_fingerprint(paths))
    if mapping is None:
        raise ValueError(f"no layout has the fields {sorted(paths)}")
    if isinstance(mapping, tuple):
        column, role, text = mapping
        return records.withColumn(
            "turns", F.coalesce(F.transform(column, lambda turn: _turn(_known_role(turn[role]), turn[text])), F.array().cast(_TURNS))
        )
    turns = []
    for role, source in mapping:
        parts = [source] if isinstance(source, str) else source
        filled = [F.when(F.col(part) != "", F.col(part)) for part in parts]
        turns.append(_turn(F.lit(role), F.concat_ws("\n", *filled)))
    return records.withColumn("turns", F.filter(F.array(*turns), lambda turn: (turn["role"] != "system") | (turn["text"] != "")))


_TURNS = "array<struct<role: string, text: string>>"


def _turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _known_role(role: Column) -> Column:
    known = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    return F.coalesce(known[role], role, F.lit(""))


def from_turn_rows(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One record with ``messages`` for each conversation of a table with a row for each turn.

    Turns go by number, those without one first; equal numbers by role and text.
    """
    message = F.struct(F.col(turn).alias("turn"), F.col(role).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    return (
        rows.groupBy(F.col(conversation).alias("conv_id"))
        .agg(F.array_sort(F.collect_list(message)).alias("_rows"))
        .select("conv_id", F.transform("_rows", lambda row: F.struct(row["role"].alias("role"), row["text"].alias("text"))).alias("messages"))
    )


def _pattern(between: str) -> str:
    """Control strings with ``between`` after their first character, as three groups."""
    rest = "|".join(_quoted(word[1:]) for word in CONTROL)
    return rf"([<\[]){between}({rest})"


def _quoted(text: str) -> str:
    return "".join(letter if letter.isalnum() or letter in "<>/_" else f"\\{letter}" for letter in text)


def escaped(text: Column) -> Column:
    r"""Put a backslash after the first character of each control string.

    Strings that already have backslashes there get one more, so
    :func:`unescaped` restores every text exactly.
    """
    return F.regexp_replace(text, _pattern(r"(\\*)"), r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, _pattern(r"\\(\\*)"), "$1$2$3")


def format_chat(records: DataFrame) -> DataFrame:
    """Add ``formatted``, the training text, and ``loss_spans`` to records with ``turns``.

    Every turn is a start mark, its role, a line break, its text and an end
    mark. Control strings in roles and texts are escaped, and line breaks in
    roles become spaces. ``loss_spans`` has ``start, length``, in code points
    from 0, of each assistant text: the parts that a model learns to write.
    """
    turn = lambda one: F.concat(F.lit(START), escaped(F.translate(one["role"], "\n", " ")), F.lit(BREAK))
    parts = F.transform(
        "turns",
        lambda one: F.struct(turn(one).alias("head"), escaped(one["text"]).alias("text"), (one["role"] == "assistant").alias("learned")),
    )
    size = lambda part: F.length(part["head"]) + F.length(part["text"]) + len(END)
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("spans"))

    def add(so_far: Column, part: Column) -> Column:
        own = F.array(F.struct((so_far["at"] + F.length(part["head"])).alias("start"), F.length(part["text"]).alias("length")))
        return F.struct(
            (so_far["at"] + size(part)).alias("at"), F.when(part["learned"], F.concat(so_far["spans"], own)).otherwise(so_far["spans"]).alias("spans")
        )

    return (
        records.withColumn("_parts", parts)
        .withColumn("formatted", F.array_join(F.transform("_parts", lambda part: F.concat(part["head"], part["text"], F.lit(END))), ""))
        .withColumn("loss_spans", F.aggregate("_parts", nothing, add, lambda end: end["spans"]))
        .drop("_parts")
    )


def read_back(formatted: str = "formatted") -> Column:
    """The turns that a formatted text holds, as :func:`format_chat` got them."""
    pieces = F.filter(F.split(formatted, _quoted(END.strip()) + "\n"), lambda piece: piece != "")
    return F.transform(
        pieces,
        lambda piece: F.struct(
            unescaped(F.substring_index(F.substring(piece, len(START) + 1, 2**31 - 1), BREAK, 1)).alias("role"),
            unescaped(F.substring(piece, F.instr(piece, BREAK) + 1, F.length(piece))).alias("text"),
        ),
    )


def learned_text(formatted: str = "formatted", spans: str = "loss_spans") -> Column:
    """The text under the loss mask, unescaped, with nothing between its parts."""
    return F.array_join(F.transform(spans, lambda span: unescaped(F.substring(F.col(formatted), span["start"] + 1, span["length"]))), "")
