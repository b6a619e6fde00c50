"""Benchmark items that leaked into training documents.

Word pairs, neighbours or with one word between them, are seeds.  An aligned
copy that scores high enough can't have two edits or more in too many gaps
between its unchanged words, so it holds a known number of the item's seeds
close together.  As many as half of these may be common ones: the seeds that
most items share are left out, and the rest must be found among the rare ones.
That loses no copy, however it was edited and however common its words are.
Where enough rare seeds stand together, the text is aligned with the item by the
Smith-Waterman method.

Items are sent to every task in blocks of bounded size, so documents are never
shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.byte_bpe import in_chunks
from shopledger.llm.joins import text_key
from shopledger.llm.words import hash_words, mix, words_of

#: Shorter items are too short to tell a leak.
LEAST_WORDS = 3
#: Words of items that are compared in one pass over the documents.
ITEM_WORDS_AT_ONCE = 1 << 19
#: Bits of the table that tells at once that a word pair is no seed.
FILTER_BITS = 1 << 23
MATCH, MISMATCH, GAP = 2, -1, -1


def align(document: np.ndarray, item: np.ndarray) -> tuple[int, int, int]:
    """Best local alignment of two word sequences: score, first and last + 1 word in the document.

    Rows of the table run over the item.  Gaps along a row are a running
    maximum, so every row is a few array operations.
    """
    n = len(document)
    steps = np.arange(n + 1) * GAP
    above, origin = np.zeros(n + 1, np.int64), np.arange(n + 1)
    best = (0, 0, 0)
    for word in item:
        diagonal = above[:-1] + np.where(document == word, MATCH, MISMATCH)
        down = above[1:] + GAP
        row = np.concatenate([[0], np.maximum(diagonal, down)])
        start = np.concatenate([[0], np.where(diagonal >= down, origin[:-1], origin[1:])])
        fresh = row <= 0
        row[fresh], start[fresh] = 0, np.flatnonzero(fresh)
        # A gap in the item's row: score at j is the largest score at i <= j plus the gaps between.
        lifted = row - steps
        reach = np.maximum.accumulate(lifted)
        source = np.maximum.accumulate(np.where(lifted == reach, np.arange(n + 1), 0))
        above, origin = reach + steps, start[source]
        at = int(above.argmax())
        if above[at] > best[0]:
            best = (int(above[at]), int(origin[at]), at)
    return best


def most_possible(document: np.ndarray, item: np.ndarray) -> int:
    """A score that no local alignment of the two word sequences exceeds.

    A document word scores MATCH at most if the item holds it, and lowers the
    score otherwise, so the best run of such scores is a bound.
    """
    total = np.concatenate([[0], np.cumsum(np.where(np.isin(document, item), MATCH, max(MISMATCH, GAP)))])
    return int((total - np.minimum.accumulate(total)).max())


def pairs_of(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seeds of a word sequence, and the place of the first word of each."""
    first = mix(hashes)
    near, apart = mix(first[:-1] + hashes[1:]), mix(first[:-2] + hashes[2:])
    return np.concatenate([near, apart]), np.concatenate([np.arange(len(near)), np.arange(len(apart))])


class ItemBlock(NamedTuple):
    """Items, and which of them each seed belongs to: items of seed i stand at first[i] to first[i + 1] - 1."""

    names: list[int]
    words: list[np.ndarray]
    needed: np.ndarray  # seeds that a copy holds at least
    spans: np.ndarray  # words that a copy takes at most
    seeds: np.ndarray
    first: np.ndarray
    items: np.ndarray
    filter: np.ndarray


def prepare_items(names: list[int], texts: list[str], min_score: float) -> ItemBlock:
    words = [hash_words(words_of(text)) for text in texts]
    own = [np.unique(pairs_of(w)[0], return_counts=True) for w in words]
    seeds, place, shared = np.unique(np.concatenate([o[0] for o in own]), return_inverse=True, return_counts=True)
    kept_seeds, needed = [], []
    for w, (_, times), part in zip(words, own, np.split(place, np.cumsum([len(o[0]) for o in own])[:-1])):
        least = max(1, math.ceil(min_score * len(w)) - 1)
        # The seeds that most items share are left out, up to half of what a copy must hold.
        common = np.argsort(-shared[part], kind="stable")
        left_out = common[np.cumsum(times[common]) <= least // 2]
        kept_seeds.append(np.delete(part, left_out))
        needed.append(least - int(times[left_out].sum()))
    item = np.repeat(np.arange(len(words)), [len(k) for k in kept_seeds])
    place = np.concatenate(kept_seeds)
    order = np.argsort(place, kind="stable")
    used, first = np.unique(place[order], return_index=True)
    known = np.zeros(FILTER_BITS, bool)
    known[(seeds[used] % np.uint64(FILTER_BITS)).astype(np.int64)] = True
    return ItemBlock(names, words, np.array(needed), np.array([2 * len(w) for w in words]), seeds[used],
                     np.append(first, len(order)), item[order], np.packbits(known, bitorder="little"))


def _candidates(hashes: np.ndarray, counts: np.ndarray, block: ItemBlock) -> Iterator[tuple[int, int, int, int]]:
    """(text, item, first word, last word) wherever enough seeds of an item stand close together.

    ``hashes`` holds the words of all texts one after the other, ``counts`` their numbers.
    """
    pairs, at = pairs_of(hashes)
    bit = (pairs % np.uint64(FILTER_BITS)).astype(np.int64)
    some = np.flatnonzero((block.filter[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1)
    seed = np.minimum(np.searchsorted(block.seeds, pairs[some]), len(block.seeds) - 1)
    hit = block.seeds[seed] == pairs[some]
    seed, at = seed[hit], at[some[hit]]
    times = block.first[seed + 1] - block.first[seed]
    item = block.items[np.repeat(block.first[seed] - (np.cumsum(times) - times), times) + np.arange(times.sum())]
    at = np.repeat(at, times)
    stops = np.cumsum(counts)
    text = np.searchsorted(stops, at, side="right")
    order = np.lexsort((at, item, text))
    text, item, at = text[order], item[order], at[order]
    # The seed as many further on as are needed must be of the same text and item, and within reach.
    last = np.arange(len(at)) + block.needed[item] - 1
    inside = np.minimum(last, len(at) - 1)
    close = (last < len(at)) & (text[inside] == text) & (item[inside] == item) & (at[inside] - at <= block.spans[item])
    low, high, text, item = at[close], at[inside[close]], text[close], item[close]
    if not len(low):
        return
    new = (np.diff(text, prepend=-1) != 0) | (np.diff(item, prepend=-1) != 0) | (np.diff(low, prepend=0) > 2 * block.spans[item])
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(low)) - 1
    begin = stops - counts
    for i, j in zip(starts.tolist(), ends.tolist()):
        yield int(text[i]), int(item[i]), int(low[i] - begin[text[i]]), int(high[j] - begin[text[i]])


def _blocks(items: DataFrame, min_score: float) -> Iterator[ItemBlock]:
    """Items in blocks of about ITEM_WORDS_AT_ONCE words."""
    names, texts, size = [], [], 0
    for row in items.toLocalIterator():
        n = len(words_of(row.text))
        if n < LEAST_WORDS:
            continue
        if names and size + n > ITEM_WORDS_AT_ONCE:
            yield prepare_items(names, texts, min_score)
            names, texts, size = [], [], 0
        names.append(row.item)
        texts.append(row.text)
        size += n
    if names:
        yield prepare_items(names, texts, min_score)


_FOUND = pa.schema([("id", pa.int64()), ("text_key", pa.int64()), ("item", pa.int64()), ("score", pa.float64()),
                    ("start", pa.int32()), ("stop", pa.int32())])


def find_leaks(documents: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
               item_text: str = "text", min_score: float = 0.5) -> DataFrame:
    """(key, text_key, item_key, score, first_word, last_word) of every document and item that it holds.

    ``score`` is the alignment's share of a word-for-word copy's.  Items of fewer than LEAST_WORDS words are too
    short to tell a leak and, like NULL texts and items without an id, match nothing.  Of several texts of an item the
    first counts.  Rows that repeat key and text are one document.
    """
    if min_score < 0.5:
        raise ValueError("copies that score below 0.5 need not hold a seed")
    tests = items.select(F.col(item_key).cast("bigint").alias("item"), F.col(item_text).cast("string").alias("text")) \
        .where("item IS NOT NULL").groupBy("item").agg(F.min("text").alias("text"))
    texts = documents.select(F.col(key).cast("bigint").alias("id"), text_key(F.col(text)).alias("text_key"),
                             F.col(text).cast("string").alias("text"))
    spark, schema = documents.sparkSession, "id bigint, text_key bigint, item bigint, score double, start int, stop int"
    found = spark.createDataFrame([], schema)
    for block in _blocks(tests, min_score):
        found = found.union(texts.mapInArrow(_searcher(spark.sparkContext.broadcast(block), min_score), schema))
    best = found.groupBy("id", "text_key", "item").agg(F.max(F.struct("score", -F.col("start"), "stop")).alias("best"))
    return best.select(F.col("id").alias(key), "text_key", F.col("item").alias(item_key), F.col("best.score").alias("score"),
                       (-F.col("best.col2")).alias("first_word"), F.col("best.stop").alias("last_word"))


def _searcher(shared, min_score: float):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        for batch in batches:
            row, found = 0, []
            for texts in in_chunks(batch.column(2).to_pylist()):
                split = [words_of(text) for text in texts]
                counts = np.array([len(words) for words in split], np.int64)
                hashes = hash_words(list(chain.from_iterable(split)))
                begin = np.cumsum(counts) - counts
                for number, item, low, high in _candidates(hashes, counts, block):
                    words, room = block.words[item], int(block.spans[item])
                    low = max(0, low - room)
                    held = hashes[begin[number] + low:begin[number] + min(int(counts[number]), high + room + 2)]
                    if most_possible(held, words) >= min_score * MATCH * len(words):
                        score, start, stop = align(held, words)
                        if score >= min_score * MATCH * len(words):
                            found.append((row + number, block.names[item], score / (MATCH * len(words)), low + start, low + stop))
                row += len(texts)
            if found:
                rows, *columns = zip(*found)
                rows = pa.array(rows)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows),
                                                  *(pa.array(c, f.type) for c, f in zip(columns, list(_FOUND)[2:]))], schema=_FOUND)

    return search
