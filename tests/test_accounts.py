"""Likely second accounts and revenue classes, against plain computations."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest

from shopledger.operators import accounts
from shopledger.operators.places import folded
from shopledger.plans import report_jobs, sql_restatements
from shopledger.sources.tables import ShopData
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark
from tests.test_plans import plan_of

CUSTOMERS = "id bigint, first_name string, middle_name string, last_name string, city string, created_at timestamp_ntz"


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def _plain_duplicates(customers: list) -> dict:
    """Every customer compared with all earlier ones of the city."""
    cities, found = defaultdict(list), {}
    for r in sorted(customers, key=lambda r: (r.created_at, r.id)):
        name = folded(" ".join(p for p in (r.first_name, r.middle_name, r.last_name) if p))
        place = cities[folded("Unbekannt" if r.city is None else r.city)]
        near = [(_edits(name, other), opened, key) for opened, key, other in place
                if r.created_at - opened <= dt.timedelta(30) and abs(len(name) - len(other)) <= 2]
        if near and min(near)[0] <= 2:
            found[r.id] = (min(near)[2], min(near)[0])
        place.append((r.created_at, r.id, name))
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_duplicate_customers_match_brute_force(spark, scale):
    customers = ShopData(spark, os.path.join(data_root(), scale)).customers()
    got = {r.id: (r.duplicate_of, r.edits) for r in accounts.duplicate_customers(customers).collect()}
    assert got == _plain_duplicates(customers.collect())


def test_every_way_to_misspell_a_name_is_found(spark):
    draw, rows, start = random.Random(3), [], dt.datetime(2024, 1, 1)
    for i in range(400):  # made-up names of 0 to 9 letters with up to three changes
        name = list("abcdefghi"[:i % 10])
        for _ in range(draw.randint(0, 3)):
            at = draw.randint(0, len(name))
            name[at:at + draw.randint(0, 1)] = draw.choice(["", "x", "ß", "É"])
        rows.append((i, "".join(name), draw.choice([None, ""]), "", draw.choice([None, "Ulm", "ULM "]), start + dt.timedelta(hours=draw.randint(0, 1500))))
    customers = spark.createDataFrame(rows + [(900, "Zoe", None, "Q", "Bonn", start), (901, "zoe", "", "q ", " bonn", start + dt.timedelta(30)),
                                              (902, "Zoe", None, "Q", "Bonn", start + dt.timedelta(60, 0, 1))], CUSTOMERS)
    got = {r.id: (r.duplicate_of, r.edits) for r in accounts.duplicate_customers(customers).collect()}
    assert got == _plain_duplicates(customers.collect())
    assert got[901] == (900, 0) and 902 not in got


def test_name_pieces_are_joined_by_shuffle(spark, small_dir):
    plan = plan_of(accounts.duplicate_customers(ShopData(spark, small_dir).customers()))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("block", [7, 100_000])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_revenue_classes_match_sql(spark, monkeypatch, scale, block):
    monkeypatch.setattr(accounts, "RANKING_BLOCK", block)
    folder = os.path.join(data_root(), scale)
    assert_same_rows(rows_of_spark(report_jobs.customer_abc_classes(spark, folder)),
                     rows_of_duck(duck(folder), sql_restatements()["customer_abc_classes"]))
