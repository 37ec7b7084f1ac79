"""How prices follow other stocks' trades: blocks of stocks do not change the result."""

from __future__ import annotations

import os

import pytest

from tickscope.operators import cross
from tickscope.plans import jobs


@pytest.mark.parametrize("size", [1, 2])
def test_blocks_do_not_matter(spark, data_dir, monkeypatch, size):
    seconds = jobs.materialize(cross.by_second(jobs.events(spark, os.path.join(data_dir, "sf0.001"))))
    whole = {tuple(r) for r in cross.cross_response(seconds).collect()}
    assert cross.cross_response(seconds).count() == len(whole)
    monkeypatch.setattr(cross, "BLOCK", size)
    assert {tuple(r) for r in cross.cross_response(seconds).collect()} == whole and whole


def test_a_follower_by_hand(spark):
    # Made-up seconds: B rises two seconds after each buy of A, and A never moves.
    rows = [("A", "2010-05-06", s, 1 if s in (10, 20) else 0, 5.0) for s in range(0, 40, 2)]
    rows += [("B", "2010-05-06", s, 0, 7.0 + (s >= 12) + (s >= 22)) for s in (8, 12, 22)]
    seconds = spark.createDataFrame(rows, "ticker string, day string, second int, direction int, price double")
    seconds = seconds.selectExpr("ticker", "date(day) AS session_date", "second", "direction", "price")
    got = {(r.ticker, r.other_ticker, r.lag): tuple(r)[3:] for r in cross.cross_response(seconds, lags=(1, 2)).collect()}
    assert got == {("A", "B", 1): (2, 0.0, 0, None), ("A", "B", 2): (2, 1.0, 0, None),
                   ("A", "A", 1): (2, 0.0, 0, None), ("A", "A", 2): (2, 0.0, 0, None)}
