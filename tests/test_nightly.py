"""The set-based nightly refresh against a night-by-night replay of gated merges."""

from __future__ import annotations

import datetime as dt
import os
from stardeck.operators.skew import salted_join
from stardeck.plans import nightly, star_schema


def test_parents_are_repeated_for_heavy_ids_only(spark, sf0001, tmp_path, monkeypatch):
    given = []

    def join(*args, heavy=None, **kwargs):
        given.append(heavy)
        return salted_join(*args, heavy=heavy, **kwargs)

    monkeypatch.setattr(star_schema, "salted_join", join)
    star_schema.fact_key_repair(spark, sf0001).collect()
    assert given == [{}] * 22
