"""Licence notices in documents, found although they are misspelt.

A notice with at most ``k`` errors, cut into ``k + 1`` pieces, has at least one
piece without any.  So all pieces of all notices are searched exactly in one
pass, and only around their places is the notice matched with errors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

# Bytes of UTF-8 text: A-Z in lower case, other ASCII characters than letters and digits as blanks.
WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
MATCH = "struct<label: string, notice: string, first_word: long, n_words: long, errors: int>"


@dataclass(frozen=True)
class Notice:
    """A short notice of a licence.

    ``text`` is in lower case without punctuation.  Words in capitals tell
    this licence from others, so they must stand as they are; each ``spacing``
    characters of the notice may have one error (0: none at all).
    """

    label: str
    text: str
    spacing: int = 12

    @property
    def words(self) -> str:
        return self.text.lower()

    @property
    def fixed(self) -> set[str]:
        return {w.lower() for w in self.text.split() if w != w.lower() or w.isdigit()}

    @property
    def errors(self) -> int:
        return len(self.text) // self.spacing if self.spacing else 0


# Usual short notices, by licence.
NOTICES = (
    Notice("mit", "under the MIT license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Notice("apache-2", "APACHE license version 2"),
    Notice("cc-by-nc", "CC BY NC", spacing=0),
    Notice("cc-by-nc", "creative commons attribution NONCOMMERCIAL"),
    Notice("cc-by-sa", "CC BY SA", spacing=0),
    Notice("cc-by-sa", "creative commons attribution SHAREALIKE"),
    Notice("gpl-2", "GNU GENERAL public license version 2"),
    Notice("gpl-3", "GNU GENERAL public license version 3"),
    Notice("lgpl", "GNU LESSER general public license"),
    Notice("agpl", "GNU AFFERO general public license"),
    Notice("mpl-2", "MOZILLA public license version 2"),
    Notice("bsd", "under the BSD license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
)


class Search:
    """All notices, ready to be searched in one pass."""

    def __init__(self, notices: Sequence[Notice]) -> None:
        import ahocorasick
        import regex

        self.notices, self.seeds = notices, ahocorasick.Automaton()
        self.patterns = [regex.compile(rf"(?b)(?<!\S)(?:{regex.escape(n.words, literal_spaces=True)}){{e<={n.errors}}}(?!\S)")
                         for n in notices]
        places: dict[str, list[tuple[int, int]]] = {}
        for which, notice in enumerate(notices):
            size, parts = len(notice.words), notice.errors + 1
            cuts = [size * i // parts for i in range(parts + 1)]
            for start, end in zip(cuts, cuts[1:]):
                places.setdefault(notice.words[start:end], []).append((which, start))
        for seed, where in places.items():
            self.seeds.add_word(seed, (len(seed), where))
        self.seeds.make_automaton()

    def __call__(self, text: str) -> list[tuple[int, int, int, int]]:
        """``start``, ``end``, errors and notice of each match in words joined by single blanks."""
        exact, near, tried = set(), set(), {}
        for last, (length, where) in self.seeds.iter(text):
            for which, offset in where:
                notice = self.notices[which]
                start, size = last + 1 - length - offset, len(notice.words)
                end = start + size
                if (start >= 0 and text.startswith(notice.words, start) and text[start - 1:start] in ("", " ")
                        and text[end:end + 1] in ("", " ")):
                    exact.add((start, end, 0, which))
                elif notice.errors and tried.get(which) != start:
                    tried[which] = start
                    window = max(0, start - notice.errors), end + notice.errors
                    if (found := self.patterns[which].search(text, *window)) and text[found.end():found.end() + 1] in ("", " "):
                        if notice.fixed <= set(found[0].split()):
                            near.add((*found.span(), sum(found.fuzzy_counts), which))
        return sorted(apart(exact | near))


def apart(matches: set[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """All exact matches, and of each notice's overlapping ones otherwise the best."""
    kept: list[tuple[int, int, int, int]] = []
    for match in sorted(matches, key=lambda m: (m[3], m[0], m[2])):
        start, _, errors, which = match
        if kept and kept[-1][3] == which and kept[-1][1] > start and (errors or kept[-1][2]):
            if errors < kept[-1][2]:
                kept[-1] = match
        else:
            kept.append(match)
    return kept


@lru_cache(maxsize=4)
def search_for(notices: tuple[Notice, ...]) -> Search:
    return Search(notices)


def license_notices(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """``doc_id``, ``n_words`` and the ``matches`` of licence notices in each document.

    Words are runs of ASCII letters and digits and of all characters beyond
    ASCII, ``A-Z`` in lower case; whatever else stands between them does not
    matter.  A match has the notice and its ``label``, its first word (from 0)
    and number of words, and its ``errors``: inserted, deleted or replaced
    characters.  All exact places are listed; of overlapping inexact ones, the best.

    A null or empty text has no words and no matches.  Repeated rows, null ids
    too, each give a row; other columns are ignored.
    """
    notices, kind = tuple(notices), dict(docs.dtypes)["doc_id"]

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = search_for(notices)
        for batch in batches:
            sizes, found = [], []
            for text in batch.column("text").to_pylist():
                words = (text or "").encode().translate(WORDS).split()
                text, at, word, matches = b" ".join(words).decode(), 0, 0, []
                for start, end, errors, which in search(text):
                    word, at = word + text.count(" ", at, start), start
                    matches.append({"label": notices[which].label, "notice": notices[which].words, "first_word": word,
                                    "n_words": text.count(" ", start, end) + 1, "errors": errors})
                sizes.append(len(words))
                found.append(matches)
            kinds = pa.struct([("label", pa.string()), ("notice", pa.string()), ("first_word", pa.int64()),
                               ("n_words", pa.int64()), ("errors", pa.int32())])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()),
                                              pa.array(found, pa.list_(kinds))], names=["doc_id", "n_words", "matches"])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, n_words long, matches array<{MATCH}>")
