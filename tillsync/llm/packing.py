"""Packing of tokenised documents into sequences of a fixed length."""

from __future__ import annotations

import bisect
import os
import zlib
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsync.llm.staging import own_columns, positions, staged, table_batches

# Words whose ids a worker remembers; the memory is emptied when it is full.
REMEMBERED_WORDS = 1 << 20
# What may follow a word as a piece of its own; an apostrophe can belong to a contraction.
PUNCTUATION = ".,;:!?#$%&*"
# Separators that Python takes for white space and the tokenizer does not.
ODD_SEPARATORS = "\x1c\x1d\x1e\x1f"


class ByteCharacters(dict):
    """For ``str.translate``: each character as the byte-level alphabet of tokenizers writes it."""

    def __missing__(self, code: int) -> str:
        from tokenizers import pre_tokenizers

        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self[code] = level.pre_tokenize_str(chr(code))[0][0]
        return self[code]


class WordIds(dict):
    """Token ids of white-space separated words as 32-bit numbers, each encoded once.

    For byte-level tokenizers that lower-case, never join text across white
    space, and keep letters and punctuation apart.
    """

    def __init__(self, tokenizer) -> None:
        super().__init__()
        self.tokenizer, self.model, self.characters = tokenizer, tokenizer.model, ByteCharacters()

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(PUNCTUATION)
        # Small letters may end in an accent of their own, which joins what follows.
        if core and len(core) < len(word) and core[-1].lower()[-1].isalnum():
            ids = self[core] + self[word[len(core):]]
        elif word.isalpha() and is_normalized("NFC", word) and (lower := word.lower()).isalpha() and "\u03a3" not in word:
            if lower != word:
                ids = self[lower]
            else:
                ids = array("I", [t.id for t in self.model.tokenize(word.translate(self.characters))]).tobytes()
        else:
            ids = self.encoded(word)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def encoded(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def of_text(self, text: str) -> bytes:
        if any(c in text for c in ODD_SEPARATORS):
            return self.encoded(text)
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=2)
def word_ids(tokenizer_json: str) -> WordIds:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return WordIds(Tokenizer.from_str(tokenizer_json))


def cut(batches: Iterable[pa.RecordBatch], tokenizer_json: str, end_id: int, length: int,
        keep_ids: bool) -> Iterator[pa.RecordBatch]:
    """Tokenise documents and cut those over ``length`` ids into pieces."""
    ids_of, end = word_ids(tokenizer_json), np.array([end_id], dtype="<u4").tobytes()
    for batch in batches:
        rows: dict[str, list] = defaultdict(list)
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            ids = ids_of.of_text(text or "") + end
            for piece, at in enumerate(range(0, len(ids), 4 * length)):
                part = ids[at:at + 4 * length]
                rows["doc_id"].append(doc_id)
                rows["piece"].append(piece)
                rows["start"].append(at // 4)
                rows["key_no"].append(len(part) // 4)
                rows["ids_crc32"].append(zlib.crc32(part))
                if keep_ids:
                    rows["ids"].append(part)
        if rows:
            yield pa.RecordBatch.from_arrays([
                pa.array(rows["doc_id"], batch.schema.field("doc_id").type), pa.array(rows["piece"], pa.int32()),
                *(pa.array(rows[n], pa.int64()) for n in ("start", "key_no", "ids_crc32")),
                *([pa.array(rows["ids"], pa.binary())] if keep_ids else [])],
                names=["doc_id", "piece", "start", "key_no", "ids_crc32"] + ["ids"] * keep_ids)


def dominant_pairs(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Fix sequences that no other choice can beat, and take them out of ``counts``.

    The reduction of Martello and Toth, over lengths instead of single
    pieces: for a piece ``s``, a set beside it dominates when every other set
    that fits could be swapped for it.  That holds for nothing, if nothing
    fits; for a piece that fills the rest exactly; and for the largest piece
    that fits, if no two pieces fit or no two are longer together than it is.
    Returns (how often, lengths).
    """
    fixed = []
    lengths = sorted(n for n, c in counts.items() if c)

    def take(times: int, *parts: int) -> None:
        fixed.append((times, parts))
        for p in parts:
            counts[p] -= times
            if not counts[p]:
                lengths.remove(p)

    for s in reversed(lengths.copy()):  # exact fits first: they stay right whatever else is fixed
        rest = capacity - s
        if rest == 0:
            take(counts[s], s)
        elif counts.get(s) and counts.get(rest):
            if times := counts[s] // 2 if s == rest else min(counts[s], counts[rest]):
                take(times, s, rest)
    for s in reversed(lengths.copy()):
        while counts[s]:
            rest = capacity - s
            smallest = [n for n in lengths[:4] for _ in range(min(3, counts[n] - (n == s)))][:3]
            if not smallest or smallest[0] > rest:
                take(counts[s], s)  # nothing fits beside it
                continue
            i = bisect.bisect_right(lengths, rest) - 1
            while i >= 0 and counts[lengths[i]] - (lengths[i] == s) < 1:
                i -= 1
            best = lengths[i]
            if len(smallest) > 1 and smallest[0] + smallest[1] <= rest:
                if len(smallest) > 2 and sum(smallest) <= rest or longest_pair(lengths, rest) > best:
                    break
            take(counts[s] // 2 if s == best else min(counts[s], counts[best]), s, best)
        else:
            continue
        break  # shorter pieces leave more room, so more sets fit beside them
    return fixed


def longest_pair(lengths: list[int], room: int) -> int:
    """The greatest sum of two lengths (or one twice) that is at most ``room``."""
    low, high, best = 0, len(lengths) - 1, 0
    while low <= high:
        both = lengths[low] + lengths[high]
        if both <= room:
            best, low = max(best, both), low + 1
        else:
            high -= 1
    return best


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Best-fit decreasing over lengths: (how often, lengths) of each kind of sequence.

    Equal sequences are filled together, so the work follows the number of
    distinct lengths, not of pieces.
    """
    open_: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)  # by room left
    for s in sorted((n for n, c in counts.items() if c), reverse=True):
        left = counts[s]
        for room in sorted(r for r in open_ if r >= s):
            kinds, open_[room] = open_[room], []
            each = room // s
            while kinds and left:
                times, parts = kinds.pop()
                full = min(times, left // each)
                if full:
                    open_[room - each * s].append((full, parts + (s,) * each))
                    left -= full * each
                if times > full and left:  # the last one takes what there is
                    open_[room - left * s].append((1, parts + (s,) * left))
                    full, left = full + 1, 0
                if times > full:
                    kinds.append((times - full, parts))
            open_[room] += kinds
            if not left:
                break
        each = capacity // s
        if left // each:
            open_[capacity - each * s].append((left // each, (s,) * each))
        if left % each:
            open_[capacity - left % each * s].append((1, (s,) * (left % each)))
    return [kind for kinds in open_.values() for kind in kinds]


class Places:
    """Where the pieces of each length go, as runs of equal sequences."""

    def __init__(self, kinds: list[tuple[int, tuple[int, ...]]]) -> None:
        taken, sequence, runs = Counter(), 0, []
        for times, parts in kinds:
            at = 0
            for n, each in Counter(parts).items():
                runs.append((n, taken[n], each, sequence, at))
                taken[n] += times * each
                at += n * each
            sequence += times
        self.runs = np.array(sorted(runs), dtype=np.int64).reshape(-1, 5)
        self.sequences = sequence

    def __call__(self, length: np.ndarray, position: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sequence, offset = np.empty_like(length), np.empty_like(length)
        for n in np.unique(length):
            mine, own = length == n, self.runs[np.searchsorted(self.runs[:, 0], n):
                                               np.searchsorted(self.runs[:, 0], n, "right")]
            run = own[np.searchsorted(own[:, 1], position[mine], "right") - 1]
            rank = position[mine] - run[:, 1]
            sequence[mine], offset[mine] = run[:, 3] + rank // run[:, 2], run[:, 4] + rank % run[:, 2] * n
        return sequence, offset


def packed(docs: DataFrame, tokenizer_json: str, length: int = 2048, end_id: int = 0,
           keep_ids: bool = False) -> DataFrame:
    """Pack all documents into as few sequences of at most ``length`` ids as best fit finds.

    Each document is its text's ids followed by ``end_id``; only one that is
    longer than a sequence is cut, into full pieces and a last shorter one.
    Every piece gets a ``sequence_id`` and a gapless ``offset`` in it.

    The plan is made from the number of pieces of each length (at most
    ``length`` numbers, whatever the size of the corpus): provably best
    sequences are fixed first, best fit decreasing packs what remains.  The
    tasks then look up each piece's place by its rank among those of its
    length.

    A null or empty text is a document of ``end_id`` alone.  Repeated rows are
    packed as often as they occur, null ids too.  Other columns are ignored.
    ``keep_ids`` adds the pieces' ids as little-endian 32-bit numbers.
    """
    kind = dict(docs.dtypes)["doc_id"]
    ids = ", ids binary" if keep_ids else ""
    pieces = staged(own_columns(docs, ["doc_id", "text"]).mapInArrow(
        lambda batches: table_batches(cut(batches, tokenizer_json, end_id, length, keep_ids)),
        f"doc_id {kind}, piece int, start long, key_no long, ids_crc32 long{ids}, task_no long, rank_no long"),
        "packing")
    counts = {n: c for n, c in pieces.groupBy("key_no").count().collect()}
    kinds = dominant_pairs(counts, length)
    places = Places(kinds + best_fit(counts, length))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = places(*(b.column(n).to_numpy() for n in ("length", "position")))
            columns = [c for c, n in zip(b.columns, b.schema.names) if n != "position"]
            names = [n for n in b.schema.names if n != "position"]
            yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, found)], names=[*names, "sequence_id", "offset"])

    return (positions(pieces, "position")
            .select("doc_id", "piece", "start", F.col("key_no").alias("length"), "ids_crc32",
                    *["ids"] * keep_ids, "position")
            .mapInArrow(place, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long{ids}, "
                               "sequence_id long, offset long"))
