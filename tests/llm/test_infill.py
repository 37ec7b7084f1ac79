"""Fill-in-middle against a plain version, on small texts made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tickscope.llm.infill import fill_in_middle, restore_text

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    rng = random.Random(3)
    alphabet = "ab é漢😀\n\t \x0b\x0e\x1f\x85 $\\"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 40))) for _ in range(300)]
    return [*texts, None, "", "   ", "x", "one two  ", "has <P> inside", "<M>", "ends with <", "word " * 20000, "é" * 9999]


def _plain(doc_id: int, text: str) -> tuple:
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    units = UNIT.findall(text)
    low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return len(units), "plain", None, None, text
    p, m, s = ("".join(units[a:b]) for a, b in ((0, low), (low, high), (high, None)))
    form = "spm" if h4 % 100 < 80 else "psm"
    output = f"<S>{s}<P>{p}<M>{m}" if form == "spm" else f"<P>{p}<S>{s}<M>{m}"
    return len(units), form, len(p), len(m), output


def test_equals_plain_version_and_restores_texts(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "own column") for i, t in enumerate(texts)], "doc_id long, text string, form string")
    done = fill_in_middle(docs.repartition(3))
    rows = done.withColumn("restored", restore_text(done["output"], done["form"])).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) == _plain(r.doc_id, text)
        assert r.restored == text
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("percent,forms", [(0, {"plain"}), (100, {"psm"})])
def test_shares_are_parameters(spark, percent, forms):
    docs = spark.createDataFrame([(i, "some words here") for i in range(20)] + [(None, "no id")], "doc_id long, text string")
    assert {r.form for r in fill_in_middle(docs, percent=percent, suffix_first=0).collect()} == forms


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
