"""Alignment of two tokenizers against a plain version, on texts made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from tickscope.llm import token_links
from tickscope.llm.tables import BATCH_SETTING
from tickscope.llm.token_links import PairHash, align_tokenizers


def _texts() -> list[str | None]:
    rng = random.Random(7)
    words = ["harbour", "don't", "Привет", "漢字かな", "x=1;", "2010", "naïve", "<|endoftext|>", "😀", "the", "of", "unseenish"]
    gaps = [" ", " ", " ", "  ", "\n", "\t ", "  ", "　  ", " \r\n"]
    texts = ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randint(1, 30))) for _ in range(120)]
    return [*texts, texts[0], texts[0], None, "", " ", "\n", "a ▁ b", "▁", "</s> <0x41>", "the " * 4000, "é" * 3000]


@pytest.fixture(scope="module")
def files() -> list[str]:
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def expected(files) -> list[tuple]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    one, other = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    one.encode_special_tokens = True
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    code = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in visible)}

    def spelling(piece: str) -> bytes:
        return bytes([int(piece[3:5], 16)]) if len(piece) == 6 and piece.startswith("<0x") else piece.replace("▁", " ").encode()

    docs = []
    for text in _texts():
        a = one.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = other.encode(text) if text else []
        sides = [[bytes(code[c] for c in one.id_to_token(i)) for i in a], [spelling(other.id_to_piece(i)) for i in b]]
        if not text or any(b"".join(s) != (" " + text).encode() for s in sides):
            docs.append(([], [], []))
            continue
        ends = [np.cumsum([len(t) for t in s]).tolist() for s in sides]
        begins = [[0, *e[:-1]] for e in ends]
        links = [(a[i], b[j]) for i in range(len(a)) for j in range(len(b))
                 if begins[0][i] < ends[1][j] and begins[1][j] < ends[0][i]] if len(a) < 500 else None
        if links is None:
            cuts = sorted({*ends[0], *ends[1]})
            links = [(a[np.searchsorted(ends[0], c)], b[np.searchsorted(ends[1], c)]) for c in cuts]
        groups, i, j = [], 0, 0
        for end in sorted({*ends[0]} & {*ends[1]}):
            i2, j2 = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append((a[i:i2], b[j:j2]))
            i, j = i2, j2
        docs.append((links, groups, [len(a), len(b)]))
    counts = Counter(pair for links, _, _ in docs for pair in set(links))
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return [
        (*(sizes or [0, 0]), len(groups), len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links),
         ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups))
        for links, groups, sizes in docs
    ]


@pytest.mark.parametrize("at_once", [token_links.PAIRS_AT_ONCE, 40])
def test_equals_plain_version(spark, files, expected, monkeypatch, at_once):
    monkeypatch.setattr(token_links, "PAIRS_AT_ONCE", at_once)
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(_texts())], "doc_id long, text string, n_a int")
    got = {r.doc_id: tuple(r)[1:] for r in align_tokenizers(docs.repartition(3), *files).collect()}
    assert got == dict(enumerate(expected))


def test_digests_are_those_of_the_groups(spark, files, expected):
    docs = spark.createDataFrame(list(enumerate(_texts())), "doc_id long, text string")
    before = spark.conf.get(BATCH_SETTING)
    got = {r.doc_id: r.groups for r in align_tokenizers(docs, *files, digest=True).collect()}
    assert got == {i: hashlib.sha256(e[-1].encode()).hexdigest() if e[-1] else "" for i, e in enumerate(expected)}
    assert spark.conf.get(BATCH_SETTING) == before


def test_every_key_has_its_own_place():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 40, 50_000))
    places = PairHash.build(keys).place(keys, np.zeros(len(keys), dtype=np.int64))
    assert np.array_equal(np.sort(places), np.arange(len(keys)))


def test_empty_table(spark, files):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0
