"""Source mixes: targets, quotas and pieces against plain computations on small tables."""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict

import pytest

from shopledger.llm import mixing
from tests.llm.small_tables import sentence

SCHEMA = "doc_id bigint, text string, source string, size string, part int, weight int"


def _documents(spark, rows):
    return spark.createDataFrame([(i, t, s, "x", 1, None) for i, t, s in rows], SCHEMA)


def _targets(sizes: dict, weights, share: float, most: float) -> dict:
    """Shares by weight, the excess of full sources dealt out again until none is left."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full: set = set()
    while True:
        rest = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        total = sum(weight[s] for s in order if s not in full)
        out = {s: most * sizes[s] if s in full else rest * weight[s] / total for s in order}
        if not (new := {s for s in order if s not in full and out[s] > most * sizes[s]}):
            return out
        full |= new


def _seats(targets: dict, seats: int) -> Counter:
    """One seat after the other to the highest quotient."""
    order = sorted(targets, key=lambda s: (s is None, s or ""))
    queue = [(1 / targets[s], i, 1) for i, s in enumerate(order) if targets[s]]
    heapq.heapify(queue)
    won: Counter = Counter()
    for _ in range(seats):
        _, i, k = heapq.heappop(queue)
        won[order[i]] += 1
        heapq.heappush(queue, ((2 * k + 1) / targets[order[i]], i, k + 1))
    return won


@pytest.fixture(scope="module")
def rows():
    made = [(i, sentence(i, 1 + i * 7 % 90), ["a", "a", "a", "b", "c", "é", None][i % 7]) for i in range(150)]
    made += [(500, None, "a"), (501, "", "b"), (502, " \n\t\x0b ", None), (503, None, "empty"), (None, "no id here", "c")]
    return made + [made[3]] * 40  # a document that was delivered many times


@pytest.mark.parametrize("block", [1, 8, 50])
def test_sources_get_their_blocks(spark, rows, block):
    got = mixing.mix(_documents(spark, rows), block_words=block, shards=5).collect()
    assert len(got) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    want = _targets(sizes, (5, 2, 1), 1.5, 2)
    seats = _seats(want, round(sum(want.values()) / block))
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        assert 0 <= r.taken <= 2 * r.size and r.taken == sum(p.stop - p.first for p in r.pieces)
        taken[r.source] += r.taken
    assert taken == {s: min(seats[s] * block, 2 * sizes[s]) for s in sizes}
    # Every shard holds whole blocks of each source, apart from a source's end.
    shards = defaultdict(Counter)
    for r in got:
        for p in r.pieces:
            assert 0 <= p.first < p.stop <= r.size
            shards[r.source][p.shard] += p.stop - p.first
    for source, words in shards.items():
        assert sum(n % block != 0 for n in words.values()) <= 1
        assert max(words) < 5 and max(words.values()) - min(words.values()) <= 2 * block


def test_reruns_agree_and_seeds_differ(spark, rows):
    docs = _documents(spark, rows)

    def taken(df, seed):
        return sorted((r.doc_id or 0, r.text_key, r.taken) for r in mixing.mix(df, block_words=8, seed=seed).collect())

    first = taken(docs, 0)
    assert first == taken(docs.repartition(7), 0)
    assert first != taken(docs, 1)


def test_texts_of_a_mix(spark, rows):
    docs = _documents(spark, rows)
    mixed = mixing.mix(docs, block_words=8, shards=3)
    texts = mixing.mixed_texts(docs, mixed).collect()
    by_source = Counter()
    for r in texts:
        by_source[r.source] += len(r.text.split())
        assert r.shard in range(3)
    want = Counter()
    for r in mixed.collect():
        want[r.source] += r.taken
    assert by_source == +want


def test_nothing_to_mix(spark, rows):
    assert mixing.mix(_documents(spark, [])).collect() == []
    empty = mixing.mix(_documents(spark, [(1, None, None), (2, "", "a")])).collect()
    assert [(r.taken, r.target, r.pieces) for r in empty] == [(0, 0.0, [])] * 2
    with pytest.raises(ValueError):
        mixing.mix(_documents(spark, rows), share=3, most=2)
