"""Training text of conversations, checked by reading it back."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Grammar: conversation = turn*; turn = TURN role TEXT text END.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
MARKS = re.compile("|".join(map(re.escape, (TURN, TEXT, END))))
SPANS = "array<struct<start: long, end: long>>"


def escape(text: str) -> str:
    """Put a backslash into everything that could open a mark; ``unescape`` takes it out."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> str:
    return "".join(f"{TURN}{role}{TEXT}{text}{END}" for role, text in turns)


def parse(formatted: str) -> list[tuple[str, str, int, int]] | None:
    """Turns of a formatted conversation with the span of each text; None if it breaks the grammar."""
    turns, role, expected, at = [], "", TURN, 0
    for mark in MARKS.finditer(formatted):
        if mark[0] != expected or expected == TURN and mark.start() != at:
            return None
        if mark[0] == TEXT:
            role = unescape(formatted[at:mark.start()])
        elif mark[0] == END:
            turns.append((role, unescape(formatted[at:mark.start()]), at, mark.start()))
        at, expected = mark.end(), {TURN: TEXT, TEXT: END, END: TURN}[expected]
    return turns if expected == TURN and at == len(formatted) else None


def round_trip(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[str, str, int, int]]]:
    """Format turns so that reading them back gives the same turns.

    Each turn is first written as it is and read back alone.  One that comes
    out otherwise, as it holds marks, whole turns or something escaped, is
    escaped; if the conversation still differs, all turns are.
    """

    def same(read: list[tuple[str, str, int, int]] | None, source: list[tuple[str, str]]) -> bool:
        return read is not None and [t[:2] for t in read] == source

    escaped = [(escape(role), escape(text)) for role, text in turns]
    mixed = [t if same(parse(render([t])), [t]) else e for t, e in zip(turns, escaped)]
    for written in (mixed, escaped):
        if same(read := parse(formatted := render(written)), turns):
            return formatted, read
    raise ValueError("a conversation does not read back as it was written")


def formatted_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One training text per ``conv_id``, with the turns in the order of ``turn``.

    ``formatted`` marks each turn and its role; ``loss_spans`` are the code
    point ranges of the texts by role ``learn_from``, ends excluded.  Marks
    inside a text are escaped, and each result is parsed again and compared
    with its source.

    A null role or text is empty.  Turns of equal number, repeated rows
    included, are all kept, ordered by role and text; null numbers come first.
    Rows with a null ``conv_id`` form one conversation.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = [], []
            for rows in batch.column("turns").to_pylist():
                formatted, read = round_trip([(r["role"], r["text"]) for r in rows])
                texts.append(formatted)
                spans.append([{"start": a, "end": b} for role, _, a, b in read if role == learn_from])
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(texts, pa.string()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                names=["conv_id", "formatted", "loss_spans"])

    kind = dict(turns.dtypes)["conv_id"]
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
            .mapInArrow(write, f"conv_id {kind}, formatted string, loss_spans {SPANS}"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Turns of formatted conversations and the text to learn from, both unescaped.

    ``turns`` is an array of ``role`` and ``text``; ``learned`` holds the text
    inside ``loss_spans``, in order.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, learned = [], []
            for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist()):
                turns.append([{"role": t[0], "text": t[1]} for t in parse(text)])
                learned.append("".join(unescape(text[s["start"]:s["end"]]) for s in spans))
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"),
                 pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                 pa.array(learned, pa.string()), pa.array([len(x) for x in batch.column("formatted").to_pylist()],
                                                          pa.int64())],
                names=["conv_id", "turns", "learned", "formatted_chars"])

    kind = dict(formatted.dtypes)["conv_id"]
    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        read, f"conv_id {kind}, turns array<struct<role: string, text: string>>, learned string, formatted_chars long")
