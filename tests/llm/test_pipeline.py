"""The corpus pipeline's stages on small rows made up for the test, odd ones among them."""

from __future__ import annotations

import os
import random
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline as cp

SCHEMA = "doc_id long, text string, n_words string, `a.b` int, n_chars long"


def _text(seed: int, words: str = "abcdefgh", n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(words, k=6)) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tables"))
    good, bad = range(100, 200), range(200, 260)
    labels = [(i, 1, 0) for i in good] + [(i, 0, 0) for i in bad]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, _text(9000, n=30)), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    rng = random.Random(1)
    words = {q: [_text(k + 500 * q, "abcdefgh" if q else "stuvwxyz", 1) for k in range(200)] for q in (0, 1)}
    rows = [(i, " ".join(rng.choices(words[int(i in good)], k=80))) for i in (*good, *bad)]
    rows += [(1, _text(1)), (1, _text(2)), (None, _text(3)), (5, _text(1) + " more"), (6, _text(4) + " " + _text(9000, n=30)),
             (None, _text(5) + " " + _text(9000, n=30)), (7, "call +1 555 010 9999 " + _text(6)), (8, None), (9, "")]
    docs = [(i, t, "own", k, None if t is None else len(t)) for k, (i, t) in enumerate(rows)]
    spark.createDataFrame(docs, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def _rows(df) -> list[tuple]:
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_quality_keeps_own_columns_and_drops_bad_and_empty_texts(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = cp.keep_good_texts(spark, docs, folder)
    assert kept.columns == docs.columns and {r.n_words for r in kept.collect()} == {"own"}
    ids = {r.doc_id for r in kept.collect()}
    assert len(ids & set(range(100, 200))) >= 95 and len(ids & set(range(200, 260))) <= 3 and not ids & {8, 9}


def test_near_copies_keep_different_texts_of_one_id(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 10 or doc_id is null")
    kept = cp.keep_one_of_near_copies(spark, docs.union(docs), folder)
    assert kept.columns == docs.columns
    gone = {(5, _text(1) + " more")}
    assert _rows(kept) == sorted(set(_rows(docs)) - gone, key=str)


def test_contaminated_rows_go_with_or_without_an_id(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = cp.drop_contaminated(spark, docs, folder)
    assert kept.columns == docs.columns
    assert _rows(kept) == [r for r in _rows(docs) if _text(9000, n=30) not in (r[1] or "")] and kept.count() == docs.count() - 2


def test_personal_data_is_masked_and_other_columns_stay(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    masked = {r.doc_id: r for r in cp.mask_personal_data(spark, docs, folder).collect()}
    assert masked[7].text == "call <PHONE> " + _text(6) and masked[7].n_chars == len(masked[7].text)
    assert masked[8].text is None and masked[100].n_words == "own"


def test_whole_pipeline_packs_what_is_left(spark, folder):
    packed = cp.run(spark, folder).collect()
    ids = {r.doc_id for r in packed}
    assert len(ids & set(range(100, 200))) >= 95 and not ids & {5, 6, 8, 9}
    for r in packed:
        assert r.start == 0 and r.length == r.doc_tokens <= 2048
