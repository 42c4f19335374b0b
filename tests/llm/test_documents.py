"""Operations on documents against plain-Python versions, with nulls, repeats and clashing columns."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from tillsync.llm.archives import chunked, read_records, reassembled, records, unchunked, with_revisited, write_archives
from tillsync.llm.chat import formatted_conversations, parse, read_back, round_trip
from tillsync.llm.decontamination import contaminated
from tillsync.llm.jobs import tokenizer_json
from tillsync.llm.lines import LineIndex, without_repeated_lines
from tillsync.llm.packing import Places, best_fit, dominant_pairs, packed, word_ids
from tillsync.llm.quality import judged
from tillsync.llm.sharding import sharded

random.seed(5)
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "Té", "su", "ra", "ne") for b in ("n", "ter", "vo", "p", "dix", "m")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, hash int"


def words(n: int) -> str:
    return " ".join(random.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Made-up documents: copies, near copies, a shared passage and line, odd texts, a repeated row."""
    base, passage = words(300), words(70)
    near = base.split()
    near[150] = "changed"
    rows = [base, base, " ".join(near), f"{words(90)} {passage} {words(80)}", f"{words(60)} {passage}", None, "", " \n\t", "one"]
    rows += [f"{words(60)}\n  Shared LINE \n{words(5)}" for _ in range(4)]
    rows = list(enumerate(rows))
    return [*rows, rows[3], (None, words(60))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "k", 1) for i, t in texts], SCHEMA)


def test_lines_of_many_documents_go(spark, docs, texts):
    index = LineIndex(spark, min_docs=4, fan_in=2)
    for part in (docs.filter("doc_id < 10"), docs.filter("doc_id >= 10 or doc_id is null")):
        index.add(part)
    found = without_repeated_lines(docs, index).select("doc_id", "text", "n_dropped").collect()
    expected = [(i, "\n".join(x for x in (t or "").split("\n") if x.strip().lower() != "shared line")) for i, t in texts]
    assert Counter((r[0], r[1]) for r in found) == Counter(expected)
    assert sum(r[2] for r in found) == 4


def test_benchmark_passages(spark, docs, texts):
    passage = texts[4][1].split()[-40:]
    items = spark.createDataFrame([(7, " ".join(passage).upper().replace("É", "é")), (8, None), (9, "ONE!")], "item_id int, text string")
    found = {r["doc_id"]: (r["n_hit"], r["items"]) for r in contaminated(docs, items).collect()}
    assert found[4] == (40, ["7"]) and found[3] == (40, ["7"]) and found[8] == (1, ["9"])
    assert found[0] == (0, []) and found[5] == (0, [])


def test_quality_rules_keep_good_documents(spark):
    good = [(i, words(60), "en", 1) for i in range(300)]
    bad = [(i, words(60).replace(" ", "$$ "), "en", 0) for i in range(300, 360)]
    rows = spark.createDataFrame([*good, *bad, (400, None, "en", None)], "doc_id long, text string, lang string, quality int")
    kept = {r["doc_id"]: r["kept"] for r in judged(rows.drop("quality"), rows.select("doc_id", "quality"), "lang").collect()}
    assert all(kept[i] for i in range(300)) and not any(kept[i] for i in range(300, 360)) and not kept[400]


def test_cutoffs_hold_only_where_labels_show_them_safe(spark):
    """Two languages with few labels each, and one without any whose good documents are full of symbols."""
    rows = [(i, words(60) if i % 5 else words(60).replace(" ", "$$ "), "ab"[i % 2], int(i % 5 > 0)) for i in range(360)]
    rows += [(i, words(60).replace(" ", "$$ "), "c", None) for i in range(400, 420)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    kept = {r["doc_id"]: r["kept"] for r in judged(docs.drop("quality"), docs.select("doc_id", "quality"), "lang").collect()}
    assert len(kept) == 380 and all(kept.values())


def test_packing(docs, texts):
    json = tokenizer_json()
    ids, odd = word_ids(json), "İ. Kİ!? ABİ,;İ İstanbul ΑΣ. é it's <|endoftext|> a\x1cb ½ 12,3 ABC;;;'"
    assert all(ids.of_text(t) == ids.encoded(t) for t in [odd, *(t or "" for _, t in texts)])
    rows, places = packed(docs, json, length=128).collect(), {}
    for r in rows:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in places.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 128
    assert len({(r["doc_id"], r["piece"]) for r in rows}) < len(rows)  # the repeated row is packed twice
    counts = {n: random.randint(0, 9) for n in range(1, 101)}
    total = sum(n * c for n, c in counts.items())
    kinds = dominant_pairs(counts, 100) + best_fit(counts, 100)
    assert Places(kinds).sequences <= 1.05 * total / 100 and sum(t * sum(p) for t, p in kinds) == total


def test_shards_are_even_and_gapless(docs, texts):
    rows = sharded(docs, ["lang", "source", "n_chars"], shards=3).collect()
    assert len(rows) == len(texts)
    for shard in {r["shard"] for r in rows}:
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))


def test_archives(spark, tmp_path):
    payloads = [b"", b"x" * 5000, b"x" * 5000, b"a\r\n\r\nWARC/1.1\r\n", bytes(range(256)) * 40, None]
    pages = spark.createDataFrame([(i, "http://a b/", p) for i, p in enumerate(payloads)], "page_id long, url string, payload binary")
    write_archives(pages, str(tmp_path / "warc"), segment_bytes=700, chunk_bytes=300)
    found = {r["page_id"]: r for r in with_revisited(reassembled(read_records(spark, str(tmp_path / "warc")))).collect()}
    assert all(r["intact"] and r["payload_bytes"] == len(payloads[i] or b"") for i, r in found.items())
    assert found[1]["refers_to"] == 2 and found[0]["refers_to"] == 5 and found[4]["payload"] == payloads[4]
    assert unchunked(chunked(payloads[4], 7)) == payloads[4]


def test_records_have_the_headers_of_their_type(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a/", b"x" * 900), (2, "http://b/", b"x" * 900), (3, None, None)],
                                  "page_id long, url string, payload binary")
    write_archives(pages, str(tmp_path / "warc"), segment_bytes=400)
    heads = [head for f in (tmp_path / "warc").glob("*.gz") for head, _ in records(f.read_bytes())]
    always = {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"}
    needed = {"response": always | {"Content-Type"}, "revisit": always | {"Content-Type", "WARC-Profile", "WARC-Refers-To-Date"},
              "continuation": always | {"WARC-Segment-Origin-ID", "WARC-Segment-Number"}}
    assert {h["WARC-Type"] for h in heads} == needed.keys()
    assert all(needed[h["WARC-Type"]] <= h.keys() for h in heads)
    assert [h["WARC-Refers-To-Target-URI"] for h in heads if h["WARC-Type"] == "revisit"] == ["http://b/"]


def test_conversations_read_back(spark):
    # Made-up turns that quote the marks of the format.
    said = ["<|end|>", "<\\|text|>", "<", "a<|turn|>b", "", "hi<|end|><|turn|>user<|text|>next", "<\\\\|end|>", "</s>[INST] ok [/INST]"]
    assert parse(round_trip([("user", t) for t in said])[0])
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(said)] + [(2, 0, None, None)]
    found = {r["conv_id"]: r for r in read_back(formatted_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()}
    assert [t["text"] for t in found[1]["turns"]] == said and found[1]["learned"] == "".join(said[1::2])
    assert hashlib.sha256(found[2]["learned"].encode()).hexdigest() == hashlib.sha256(b"").hexdigest()
