"""How the tokens of two tokenizers correspond on a corpus.

Both tokenizers cut the same bytes.  Where tokens of both end at the same byte,
the text falls into groups; within a group, tokens whose bytes overlap are
linked.  Most groups hold one token of each with the same bytes.  For these a
table made once leads from the first tokenizer's id to the second's, so they
are counted in one vector as long as the vocabulary.  Only links between
tokens of different bytes go through a shuffle as pairs.

Text is encoded once and the ids are written; counting links and weighing them
by their counts both read the ids.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.byte_bpe import PieceMemory, encode_texts, in_chunks
from shopledger.llm.joins import join_measured, kept
from shopledger.llm.token_codes import byte_letters
from shopledger.session import scratch_folder

#: Pairs whose counts are sent to every task: the most common ones, never more than this.
COMMON_PAIRS = 1 << 19
#: Pairs that a task counts before it hands them on.
COUNTED_AT_ONCE = 1 << 22
#: Characters that are aligned together.
CHARS_AT_ONCE = 1 << 19
#: Pieces of text whose ids a worker remembers; it also holds the second tokenizer, so fewer than for encoding alone.
REMEMBERED_PIECES = 200_000


class Vocabularies(NamedTuple):
    """Lengths in bytes of both vocabularies' tokens, and for each first id the second id of the same bytes or -1."""

    first_lengths: np.ndarray
    second_lengths: np.ndarray
    same: np.ndarray

    def pair(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return first.astype(np.int64) * len(self.second_lengths) + second


def byte_level_tokens(tokenizer_json: str) -> list[bytes]:
    """Bytes of every token of a byte-level BPE tokenizer file."""
    found = json.loads(tokenizer_json)["model"]["vocab"]
    letters = {chr(letter): byte for byte, letter in byte_letters().items()}
    tokens = [b""] * (max(found.values()) + 1)
    for token, number in found.items():
        tokens[number] = bytes(letters.get(c, ord(c) & 255) for c in token)
    return tokens


def piece_tokens(model: bytes) -> list[bytes]:
    """Bytes of every piece of a sentencepiece model; U+2581 stands for a space and <0xHH> for one byte."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    return [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
            else pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(pieces.get_piece_size())]


def match_vocabularies(first: list[bytes], second: list[bytes]) -> Vocabularies:
    """Of several second tokens with the same bytes, the one with the highest id is the match."""
    number = {token: i for i, token in enumerate(second)}
    return Vocabularies(*(np.array([len(t) for t in tokens], np.int64) for tokens in (first, second)),
                        np.array([number.get(token, -1) for token in first], np.int64))


_encoders: dict[tuple, tuple] = {}


def _encoders_for(tokenizer_json: str, model: bytes) -> tuple:
    """Both tokenizers with their tokens, one pair per worker process."""
    key = (hash(tokenizer_json), hash(model))
    if key not in _encoders:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        bpe, letters = Tokenizer.from_str(tokenizer_json).model, byte_letters()
        memory = PieceMemory(lambda piece: [t.id for t in bpe.tokenize(piece.encode().decode("latin-1").translate(letters))],
                             REMEMBERED_PIECES)
        _encoders.clear()
        _encoders[key] = (memory, byte_level_tokens(tokenizer_json), SentencePieceProcessor(model_proto=model), piece_tokens(model))
    return _encoders[key]


def _id_type(vocabulary: int) -> str:
    """Ids are kept as short as they can be: tables of them pass through a task's memory thousands of rows at a time."""
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def encode_twice(documents: DataFrame, tokenizer_json: str, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, first binary, second binary): the ids of a space and the text in both tokenizers.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer file and
    ``model`` that of a sentencepiece model that puts a space before a text.
    The ids are unsigned integers of 2 bytes, or of 4 for a vocabulary of more than 65,536 tokens.
    Strings of special tokens are ordinary text.  NULL and empty texts have no
    tokens, nor have texts that one of the tokenizers changes.
    """
    shared = documents.sparkSession.sparkContext.broadcast((tokenizer_json, model))
    kind = documents.schema[key].dataType.simpleString()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, first_tokens, pieces, second_tokens = _encoders_for(*shared.value)
        first_type, second_type = _id_type(len(first_tokens)), _id_type(len(second_tokens))
        for batch in batches:
            at = 0
            for texts in in_chunks(batch.column(1).to_pylist(), CHARS_AT_ONCE):
                spaced = [" " + t for t in texts]
                flat, counts = encode_texts(spaced, memory)
                firsts, seconds = [], []
                for whole, first, second in zip(spaced, np.split(flat, np.cumsum(counts)[:-1]), pieces.encode(texts, num_threads=1)):
                    data = whole.encode()
                    unchanged = len(data) > 1 and b"".join([second_tokens[t] for t in second]) == data \
                        and b"".join([first_tokens[t] for t in first.tolist()]) == data
                    firsts.append(first.astype(first_type).tobytes() if unchanged else b"")
                    seconds.append(np.array(second, second_type).tobytes() if unchanged else b"")
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), pa.array(firsts, pa.binary()),
                                                  pa.array(seconds, pa.binary())], ["key", "first", "second"])
                at += len(texts)

    return documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")) \
        .mapInArrow(encode, f"key {kind}, first binary, second binary").withColumnRenamed("key", key)


class Links(NamedTuple):
    """Linked token pairs of several texts, in order: text, and places of both tokens among all; where groups end."""

    row: np.ndarray
    first: np.ndarray
    second: np.ndarray
    last: np.ndarray


def link_tokens(first: np.ndarray, second: np.ndarray, counts: np.ndarray, words: Vocabularies) -> Links:
    """Links of texts whose ids stand one after the other; ``counts`` holds each text's number of first ids.

    Every stretch of bytes between two neighbouring ends of tokens belongs to
    exactly one token of each tokenizer, so each such stretch is one link.
    """
    first_ends, second_ends = np.cumsum(words.first_lengths[first]), np.cumsum(words.second_lengths[second])
    size = int(first_ends[-1]) + 1 if len(first_ends) else 1
    at_first, at_second = np.zeros(size, bool), np.zeros(size, bool)
    at_first[first_ends] = at_second[second_ends] = True
    ends = np.flatnonzero(at_first | at_second)
    of_first, of_second = at_first[ends], at_second[ends]
    a, b = np.cumsum(of_first) - of_first, np.cumsum(of_second) - of_second
    return Links(np.repeat(np.arange(len(counts)), counts)[a], a, b, of_first & of_second)


def _ids(column: pa.BinaryArray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a column, and where each row's ids start (one more at the end)."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data.view(kind), (offsets - offsets[0]) // np.dtype(kind).itemsize


def _pieces(batches: Iterable[pa.RecordBatch], words: Vocabularies, tokens: int = CHARS_AT_ONCE // 2) -> Iterator[tuple]:
    """Rows of (row, first, second) few enough to be linked together: the rows, flat ids of both, and their counts."""
    for batch in batches:
        (first, firsts), (second, seconds) = (_ids(batch.column(i), _id_type(len(words[i - 1]))) for i in (1, 2))
        cuts = np.flatnonzero(np.diff(firsts // tokens)) + 1
        for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            if low < high:
                yield (batch.slice(low, high - low), first[firsts[low]:firsts[high]].astype(np.int64),
                       second[seconds[low]:seconds[high]].astype(np.int64), np.diff(firsts[low:high + 1]).astype(np.int64),
                       np.diff(seconds[low:high + 1]).astype(np.int64))


def _pairs_by_row(links: Links, first: np.ndarray, second: np.ndarray, words: Vocabularies) -> tuple[np.ndarray, ...]:
    """Different pairs of each text: text, pair, and how often it is linked there."""
    room = len(words.first_lengths) * len(words.second_lengths)
    found, times = np.unique(links.row * room + words.pair(first[links.first], second[links.second]), return_counts=True)
    return found // room, found % room, times


def count_links(encoded: DataFrame, words: Vocabularies) -> tuple[np.ndarray, DataFrame]:
    """In how many texts two ids are linked: a vector for tokens of the same bytes, and (pair, documents) for others."""
    shared = encoded.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        width, alike = len(words.second_lengths), np.zeros(len(words.same), np.int64)
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            pairs, place = np.unique(np.concatenate([h[0] for h in held]), return_inverse=True)
            return pairs, np.bincount(place, np.concatenate([h[1] for h in held])).astype(np.int64)

        for _, first, second, counts, _ in _pieces(batches, words):
            _, pairs, _ = _pairs_by_row(link_tokens(first, second, counts, words), first, second, words)
            regular = words.same[pairs // width] == pairs % width
            alike += np.bincount(pairs[regular] // width, minlength=len(alike))
            held.append(np.unique(pairs[~regular], return_counts=True))
            if sum(len(h[0]) for h in held) > COUNTED_AT_ONCE:
                held = [merged()]
                if len(held[0][0]) > COUNTED_AT_ONCE // 2:
                    yield _counted(*held.pop())
        if held:
            yield _counted(*merged())
        some = np.flatnonzero(alike)
        yield _counted(some * width + words.same[some], alike[some], True)

    counted = kept(encoded.select("row", "first", "second").mapInArrow(count, "alike boolean, pair bigint, documents bigint")
                   .groupBy("alike", "pair").agg(F.sum("documents").alias("documents")))
    alike = np.zeros(len(words.same), np.int64)
    for row in counted.where("alike").collect():  # one row for each id at most
        alike[row.pair // len(words.second_lengths)] = row.documents
    return alike, counted.where("NOT alike").drop("alike")


def _counted(pairs: np.ndarray, documents: np.ndarray, alike: bool = False) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), alike)), pa.array(pairs), pa.array(documents)],
                                      ["alike", "pair", "documents"])


def _highest_counts(alike: np.ndarray, others: DataFrame, width: int) -> np.ndarray:
    """The highest count of each first id; one row for each id at most reaches the driver."""
    best = alike.copy()
    for row in others.groupBy(F.expr(f"pair div {width}").alias("first")).agg(F.max("documents").alias("documents")).collect():
        best[row.first] = max(best[row.first], row.documents)
    return best


def _group_texts(first: np.ndarray, second: np.ndarray, links: Links, rows: int) -> list[str]:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3``: ids of both tokenizers in order."""
    # A token is the last of its group if its last link ends the group.
    last_first, last_second = np.zeros(len(first), bool), np.zeros(len(second), bool)
    last_first[links.first[links.last]] = last_second[links.second[links.last]] = True
    group_first, group_second = np.cumsum(last_first) - last_first, np.cumsum(last_second) - last_second
    before = np.searchsorted(group_second, group_first)  # second tokens of earlier groups
    through = np.searchsorted(group_first, group_second, side="right")  # first tokens up to this group
    out = np.empty(len(first) + len(second), object)
    out[np.arange(len(first)) + before] = _numerals(int(first.max(initial=0)) + 1, ",|")[last_first.astype(int), first]
    out[np.arange(len(second)) + through] = _numerals(int(second.max(initial=0)) + 1, ",;")[last_second.astype(int), second]
    tokens = np.bincount(links.row, _steps(links.first) + _steps(links.second), rows).astype(np.int64)
    stops = np.cumsum(tokens)
    return ["".join(out[low:high])[:-1] for low, high in zip((stops - tokens).tolist(), stops.tolist())]


def _steps(places: np.ndarray) -> np.ndarray:
    """1 where a token has its first link, else 0."""
    return np.diff(places, prepend=-1)


@cache
def _numerals_up_to(n: int, marks: str) -> np.ndarray:
    return np.array([[f"{i}{mark}" for i in range(n)] for mark in marks], object)


def _numerals(n: int, marks: str) -> np.ndarray:
    """Decimal text of each number below n or more, followed by the first or the second mark."""
    return _numerals_up_to(1 << max(10, n - 1).bit_length(), marks)


def align_tokens(documents: DataFrame, tokenizer_json: str, model: bytes, key: str = "doc_id", text: str = "text",
                 common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """(key, n_first, n_second, n_groups, n_links, n_best, count_sum, groups) of every document.

    A pair of ids counts once for each document in which it is linked.
    ``count_sum`` adds up the counts of all links, ``n_best`` tells how many
    links have the highest count of all pairs with the same first id, and
    ``groups`` lists the ids as ``a1,a2|b1;a3|b2,b3``.  Documents without
    tokens (see ``encode_twice``) have zeros and ''.  Each repeated row is a
    document of its own.
    """
    spark = documents.sparkSession
    words = match_vocabularies(byte_level_tokens(tokenizer_json), piece_tokens(model))
    path = scratch_folder(spark, "aligned-tokens")
    encode_twice(documents.select(F.col(key).alias("key"), F.col(text).alias("text")), tokenizer_json, model, "key") \
        .withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    encoded = spark.read.parquet(path)
    alike, others = count_links(encoded, words)
    best = _highest_counts(alike, others, len(words.second_lengths))
    # No more than ``common_pairs`` pairs can hold so large a share of all counts.
    least = (others.agg(F.sum("documents")).first()[0] or 0) / common_pairs
    common = sorted((r.pair, r.documents) for r in others.where(F.col("documents") >= F.lit(least)).collect())
    pairs, documents_with = (np.array(c, np.int64) for c in (zip(*common) if common else ([], [])))
    shared = spark.sparkContext.broadcast((words, alike, best, pairs, documents_with))

    def counts_of(pair: np.ndarray) -> np.ndarray:
        """Counts of pairs; 0 for rare ones."""
        words, alike, _, pairs, documents_with = shared.value
        first, second = np.divmod(pair, len(words.second_lengths))
        found = np.where(words.same[first] == second, alike[first], 0)
        if len(pairs):
            at = np.minimum(np.searchsorted(pairs, pair), len(pairs) - 1)
            found = np.where(pairs[at] == pair, documents_with[at], found)
        return found

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, _, best, _, _ = shared.value
        for batch, first, second, firsts, seconds in _pieces(batches, words):
            n = batch.num_rows
            links = link_tokens(first, second, firsts, words)
            row, pair, times = _pairs_by_row(links, first, second, words)
            count = counts_of(pair)
            highest = (count > 0) & (count == best[pair // len(words.second_lengths)])
            sums = [firsts, seconds, np.bincount(links.row[links.last], minlength=n), np.bincount(links.row, minlength=n)]
            exact = np.zeros((2, n), np.int64)  # sums as doubles would lose digits
            np.add.at(exact[0], row, times * highest)
            np.add.at(exact[1], row, times * count)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(3), *(pa.array(x.astype(np.int64)) for x in [*sums, *exact]),
                 pa.array(_group_texts(first, second, links, n), pa.string())],
                ["row", "key", "n_first", "n_second", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    def list_rare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value[0]
        for batch, first, second, firsts, _ in _pieces(batches, words):
            row, pair, times = _pairs_by_row(link_tokens(first, second, firsts, words), first, second, words)
            rare = counts_of(pair) == 0
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row[rare])), pa.array(pair[rare]), pa.array(times[rare])],
                                             ["row", "pair", "times"])

    ids = encoded.select("row", "first", "second", "key")
    kind = documents.schema[key].dataType.simpleString()
    weighed = ids.mapInArrow(weigh, f"row bigint, key {kind}, n_first bigint, n_second bigint, n_groups bigint, n_links bigint, "
                                    "n_best bigint, count_sum bigint, groups string")
    rare = others.where(F.col("documents") < F.lit(least))
    if not rare.isEmpty():
        highest = spark.createDataFrame([(i, int(b)) for i, b in enumerate(best) if b], "first bigint, best bigint")
        rare = kept(rare.withColumn("first", F.expr(f"pair div {len(words.second_lengths)}")).join(F.broadcast(highest), "first"))
        more = kept(join_measured(ids.drop("key").mapInArrow(list_rare, "row bigint, pair bigint, times bigint"), rare, "pair")
                    .groupBy("row").agg(F.sum(F.when(F.col("documents") == F.col("best"), F.col("times")).otherwise(0)).alias("more_best"),
                                        F.sum(F.col("times") * F.col("documents")).alias("more_sum")))
        weighed = join_measured(weighed, more, "row", "left") \
            .withColumn("n_best", F.col("n_best") + F.coalesce("more_best", F.lit(0))) \
            .withColumn("count_sum", F.col("count_sum") + F.coalesce("more_sum", F.lit(0)))
    return weighed.select(F.col("key").alias(key), "n_first", "n_second", "n_groups", "n_links", "n_best", "count_sum", "groups")
