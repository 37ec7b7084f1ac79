"""Operators on documents against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tickscope.llm.byte_repeats import remove_byte_repeats
from tickscope.llm.class_model import score_texts
from tickscope.llm.contamination import find_items
from tickscope.llm.near_copies import group_near_copies
from tickscope.llm.packing import default_tokenizer, pack_documents, shortest_pack_first
from tickscope.llm.passages import remove_repeats
from tickscope.llm.private import find_private, find_spans, mask_private
from tickscope.llm.quality import score_quality
from tickscope.llm.quotations import build_conversations
from tickscope.llm.toxicity import score_toxicity

SCHEMA = "doc_id long, text string, window string, key string"


def _texts() -> list[str | None]:
    """Invented prose with copies, near copies, shared passages, odd and empty texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeiou", k=rng.randint(1, 6))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 150))) for _ in range(60)]
    shared = " ".join(rng.choices(words, k=40))
    texts += [t + " " + shared for t in texts[:8]] + texts[:6]
    for t in texts[10:20]:
        near = t.split()
        near[len(near) // 2] = "CHANGED"
        texts.append(" ".join(near))
    return [*texts, None, "", " \n\t", "é" * 300, "ab " * 900, "one two", "One two", shared + "\n" + shared]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, "x") for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, (None, "a row without an id", None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def plain() -> dict[int, bytes]:
    return {i: (t or "").encode() for i, t in enumerate(_texts())}


def _by_id(df) -> dict:
    return {r.doc_id: r for r in df.collect() if r.doc_id is not None}


def test_repeated_passages(docs, plain):
    got = _by_id(remove_repeats(docs))
    first = {}
    for i, text in plain.items():
        w = text.split()
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    for i, text in plain.items():
        w = text.split()
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(13)}
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        assert (got[i].n_words, got[i].n_removed, got[i].kept_text.encode()) == (len(w), len(gone), kept)


def test_repeated_bytes(docs, plain):
    got = _by_id(remove_byte_repeats(docs))
    seen = set()
    for i, text in plain.items():
        gone = set()
        for k in range(len(text) - 99):
            if text[k : k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(text[k : k + 100])
        kept = bytes(x for k, x in enumerate(text) if k not in gone)
        assert (got[i].n_bytes, got[i].n_removed, bytes(got[i].kept)) == (len(text), len(gone), kept)
        assert got[i].n_spans == sum(k - 1 not in gone for k in gone)


def test_near_copies(docs, plain):
    sets = {}
    for i, text in plain.items():
        w = text.lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    links = Counter()
    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                links.update((i, j))
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    got = _by_id(group_near_copies(docs))
    assert {i: (r.n_shingles, r.component_id, r.n_links) for i, r in got.items()} == {
        i: (len(sets[i]), root[i], links[i]) for i in sets
    }


def test_contamination(spark, docs, plain):
    item = " ".join(plain[3].decode().split()[:30])
    items = spark.createDataFrame([(1, item), (2, "nothing like this is anywhere in there"), (3, None)], "item_id long, text string")
    shingles = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for i, w in ((i, t.lower().split()) for i, t in plain.items())}
    words = item.encode().split()
    own = {tuple(words[k : k + 5]) for k in range(len(words) - 4)}
    expected = {(i, 1) for i, s in shingles.items() if len(own & s) >= 0.75 * len(own)}
    assert expected
    assert {(r.doc_id, r.item_id) for r in find_items(docs, items).collect()} == expected


def test_packing_is_gapless_and_whole(docs, plain):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer())
    rows = pack_documents(docs.where("doc_id is not null"), default_tokenizer(), 64).collect()
    for i, text in plain.items():
        ids = [*tokenizer.encode(text.decode(), add_special_tokens=False).ids, 1]
        at = 0
        for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start):
            cut = b"".join(x.to_bytes(4, "little") for x in ids[at : at + r.length])
            assert (r.start, r.ids_crc32, r.doc_tokens) == (at, zlib.crc32(cut), len(ids))
            at += r.length
        assert at == len(ids)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64


def test_packing_patterns_use_every_piece():
    histogram = {10: 3, 7: 5, 3: 11, 1: 2}
    used = Counter()
    for count, pattern in shortest_pack_first(histogram, 10):
        assert sum(pattern) <= 10
        used.update({length: count * n for length, n in Counter(pattern).items()})
    assert used == histogram


def test_language_model(docs, plain):
    def tokens(text):
        return [*text.lower().split(), None]

    learn = Counter(t for i, x in plain.items() if zlib.crc32(str(i).encode()) % 10 for t in tokens(x))
    learn.update(tokens(b"a row without an id"))
    total, kinds = sum(learn.values()), len(learn)
    got = _by_id(score_texts(docs))
    for i, text in plain.items():
        base = sum(math.log10((learn[t] + 0.1) / (total + 0.1 * (kinds + 1))) for t in tokens(text))
        assert got[i].base_score == pytest.approx(base)
        assert (got[i].n_tokens, got[i].n_known) == (len(tokens(text)), sum(t in learn for t in tokens(text)))
        assert got[i].train_tokens == total and got[i].score < 0


def test_personal_data(spark):
    # Made-up addresses and numbers; the card and account numbers only have valid checksums.
    text = "é mail a.b@c.example.org or +1 (555) 010-9999, card 4111 1111 1111 1111, 10.0.0.256 10.0.0.25 GB82WEST12345698765432"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "1" * 5000)], "doc_id long, text string")
    got = _by_id(find_private(docs))
    assert [(s.kind, text[s.start : s.end]) for s in got[1].private] == [
        ("email", "a.b@c.example.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-9999"), ("iban", "GB82WEST12345698765432"),
    ]
    assert not got[2].private and not got[3].private
    masked = _by_id(mask_private(docs))
    assert masked[1].text.startswith("é mail <EMAIL> or <PHONE>, card <CARD>,") and masked[2].text is None


def test_quality_measures_and_verdict(spark, docs, plain):
    labels = spark.createDataFrame([(i, 1) for i in range(20)], "doc_id long, quality int")
    for i, r in _by_id(score_quality(docs, labels)).items():
        text = plain[i].decode()
        words = re.findall(r"[^ \t-\r]+", text)
        runs = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if runs[tuple(words[k : k + 5])] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if x.strip()]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r.kept and r.base_failed)


def test_account_numbers_before_capitals_and_digits():
    # Made-up payment lines; the account numbers are the usual published examples.
    text = "DE89 3704 0044 0532 0130 00 EUR 500 or GB82 WEST 1234 5698 7654 32 BE68 5390 0754 7034 AB13 BE68539007547034"
    assert [text[s["start"] : s["end"]] for s in find_spans(text) if s["kind"] == "iban"] == [
        "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "BE68 5390 0754 7034", "BE68539007547034"]


@pytest.mark.parametrize("size", [200, 2000])
def test_quality_verdict_holds_at_any_corpus_size(spark, size):
    # Made-up texts: good and bad ones use different words, some words are common to both.
    rng = random.Random(size)
    vocabulary = {q: [f"{'bg'[q]}{k}" for k in range(300)] + [f"c{k}" for k in range(300)] for q in (0, 1)}
    rows = [(i, " ".join(rng.choices(vocabulary[i % 4 > 0], k=60)), int(i % 4 > 0)) for i in range(size)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    got = _by_id(score_quality(df.select("doc_id", "text"), df.where("doc_id % 3 = 0").select("doc_id", "quality")))
    for quality in (0, 1):
        judged = [got[i].kept for i, _, q in rows if q == quality and i % 3]
        assert sum(k == bool(quality) for k in judged) > 0.95 * len(judged)


def test_quality_learns_from_every_trusted_document(spark):
    # Made-up texts, each of words of its own, so that only a document itself teaches its wording.
    text = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(11)), lambda k: F.concat(F.lit("w"), F.hex("doc_id"), F.lit("x"), k.cast("string"))), " ")
    docs = spark.range(30_000).withColumnRenamed("id", "doc_id").withColumn("text", text)
    labels = docs.where("doc_id < 27000").select("doc_id", F.lit(1).alias("quality"))
    learned = F.expr("doc_id < 27000 and crc32(cast(cast(doc_id as string) as binary)) % 5 != 0")
    scores = score_quality(docs, labels, carry=["doc_id"]).groupBy(learned.alias("learned")).agg(
        F.min("quality_score"), F.max("quality_score")).collect()
    (_, lowest, _), (_, _, highest) = sorted(scores, reverse=True)
    assert lowest > highest


def test_toxicity_of_held_out_texts(spark):
    # "grumblefoo" stands in for an insult in these made-up texts.
    rng = random.Random(1)
    rows = []
    for i in range(300):
        words = rng.choices(["sun", "rain", "walk", "house", "tree", "river"], k=30)
        rows.append((i, " ".join(words + ["grumblefoo"] * (2 * (i % 3 == 0))), int(i % 3 == 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = _by_id(score_toxicity(df.select("doc_id", "text"), df.select("doc_id", "toxic")))
    assert all(got[i].predicted == toxic for i, _, toxic in rows if got[i].held_out)
    assert {got[i].held_out for i, _, _ in rows} == {True, False}


def test_conversations_from_quotes(spark):
    # Made-up messages.
    rows = [(1, "Shall we meet?"), (2, "Yes, at noon.\n> Shall we meet?"), (3, "Good.\n> Yes, at  noon.\n> > Shall we meet?"),
            (4, "No.\n> shall we meet?"), (5, None), (None, "> lost")]
    got = {r.message_id: r for r in build_conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert {i: (r.thread_id, r.reply_to, r.depth) for i, r in got.items()} == {
        1: (1, None, 0), 2: (1, 1, 1), 3: (1, 2, 2), 4: (1, 1, 1), 5: (5, None, 0)}
    assert [i for i, _ in sorted(got.items(), key=lambda x: (x[1].thread_id, x[1].position))] == [1, 2, 4, 3, 5]
    assert got[3].text == "Good."


def test_long_thread_is_numbered_across_tasks(spark):
    # Made-up messages: a chain of answers, and many answers to its first message.
    rows = [(1, "start")] + [(i, f"turn {i}\n> {'start' if i == 2 else f'turn {i - 1}'}") for i in range(2, 40)]
    rows += [(i, f"aside {i}\n> start") for i in range(40, 90)]
    got = build_conversations(spark.createDataFrame(rows, "message_id long, text string").repartition(5)).collect()
    depth = {i: i - 1 if i < 40 else 1 for i, _ in rows}
    assert {r.message_id: r.depth for r in got} == depth
    assert [r.message_id for r in sorted(got, key=lambda r: r.position)] == sorted(depth, key=lambda i: (depth[i], i))
    assert sorted(r.position for r in got) == list(range(1, 90))


def test_empty_tables(spark, docs):
    none = docs.where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [remove_repeats(none), remove_byte_repeats(none), group_near_copies(none), score_texts(none),
               score_quality(none, labels), score_toxicity(none, labels), find_private(none), pack_documents(none, default_tokenizer())]
    assert [r.count() for r in results] == [0] * len(results)
