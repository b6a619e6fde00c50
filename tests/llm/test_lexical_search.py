"""Ranked search against scores worked out for every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from shopledger.llm import lexical_search
from tests.llm.small_tables import ODD_TEXTS, documents, sentence

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def _ranked(texts: dict, queries: list, k: int) -> list[tuple]:
    held = {key: Counter(_terms(text)) for key, text in texts.items()}
    n = sum(1 for terms in held.values() if terms)
    length = sum(terms.total() for terms in held.values())
    df = Counter(term for terms in held.values() for term in terms)
    out = []
    for query, text in queries:
        scores = []
        for key, terms in held.items():
            m = 25 + 75 * terms.total() * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * terms[t] // (1000 * terms[t] + 8 * m))
                        for t in _terms(text) if terms[t])
            if score:
                scores.append((-score, key is None, key))
        out += [(query, rank, key, -score) for rank, (score, _, key) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.fixture(scope="module")
def texts():
    words = sentence(1, 60).split()
    made = {i: " ".join(words[(i * j * j) % 60] for j in range(1, 2 + i % 50)) for i in range(100, 400)}
    made |= {i: made[101] for i in range(500, 540)}  # ties
    return made | ODD_TEXTS | {900: "often " * 400 + made[120], 901: "Ünit ünit ÉCOLE école don't x_y", 902: sentence(3, 20_000)}


def _search(spark, texts, queries, scratch, k=10):
    lexical_search.write_index(documents(spark, texts).repartition(5), f"{scratch}/index")
    asked = spark.createDataFrame(queries, "item_id bigint, text string")
    return [tuple(r) for r in lexical_search.search(spark, f"{scratch}/index", asked, k).collect()]


@pytest.mark.parametrize("terms_at_once", [1 << 15, 40])
def test_search_equals_scoring_everything(spark, texts, scratch, monkeypatch, terms_at_once):
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", terms_at_once)  # one pass over the index, or several
    queries = [(1, texts[120]), (2, texts[101]), (3, "often OFTEN " + texts[150]), (4, "ünit École"), (5, "nowhere else"),
               (6, None), (7, ""), (8, texts[902][:500]), (9, "12ab a"), (None, texts[130])]
    got = _search(spark, texts, queries + queries[:1], scratch)
    assert sorted(got, key=str) == sorted(_ranked(texts, queries, 10), key=str)


def test_empty_tables(spark, texts, scratch):
    assert _search(spark, texts, [], f"{scratch}/a") == []
    assert _search(spark, {}, [(1, "a")], f"{scratch}/b") == []
    assert _search(spark, {1: None, 2: "--"}, [(1, "a")], f"{scratch}/c") == []


def test_repeated_documents_rank_each(spark, scratch):
    lexical_search.write_index(documents(spark, {1: "one two", 2: "two three"}, repeated=1), f"{scratch}/index")
    asked = spark.createDataFrame([(7, "one")], "item_id bigint, text string")
    assert [(r.rank, r.doc_id) for r in lexical_search.search(spark, f"{scratch}/index", asked).orderBy("rank").collect()] \
        == [(1, 1), (2, 1)]
