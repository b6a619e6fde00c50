"""Byte-level BPE encoding and decoding of text columns.

Texts are cut into pieces (contractions, words, numbers, other symbols, white
space) before byte pairs are merged.  The cut is usually written as a regular
expression.  Here it is a small automaton over character classes: every
character stands for a function from automaton state to automaton state, and
because composing such functions is associative, the states before all
characters of a batch come from one array scan instead of one match at a time.

Each distinct piece is merged once per Python worker and remembered; the
memory for that is bounded.
"""

from __future__ import annotations

import base64
import heapq
import os
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The split pattern that ``piece_starts`` follows.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Code points of Unicode's White_Space property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F,
               0x3000]

#: Distinct pieces that a worker remembers before it starts afresh.
REMEMBERED_PIECES = 700_000
#: Characters that are scanned at once.
SCAN_CHARS = 1 << 19
#: Stands between two texts of a batch; outside Unicode.
END_OF_TEXT = 0x110000

LETTER, NUMBER, OTHER, SPACE, BLANK, END = range(6)

# What a character means to the automaton: its class, and for white space and
# apostrophes also what follows.
(S_LETTER, S_NUMBER, S_OTHER, S_WHITE, S_JOINING_BLANK, S_LAST_WHITE, S_END, S_SHORT_SUFFIX,
 S_LONG_SUFFIX) = range(9)
# What has been read of the current piece.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_WHITE, AFTER_BLANK, ONE_LEFT, TWO_LEFT = range(8)


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The state after ``symbol``, and whether a piece starts at it."""
    if symbol == S_END:
        return FRESH, True
    if state == TWO_LEFT:
        return ONE_LEFT, False
    if state == ONE_LEFT:
        return FRESH, False
    symbolic = symbol in (S_OTHER, S_SHORT_SUFFIX, S_LONG_SUFFIX)
    running = {S_LETTER: IN_LETTERS, S_NUMBER: IN_NUMBERS, S_WHITE: IN_WHITE}.get(symbol, IN_OTHER if symbolic else -1)
    if running == state or (state == AFTER_BLANK and running != -1):
        return running, False
    starts = {S_JOINING_BLANK: AFTER_BLANK, S_LAST_WHITE: FRESH, S_SHORT_SUFFIX: ONE_LEFT, S_LONG_SUFFIX: TWO_LEFT}
    return starts.get(symbol, running), True


def _transition_tables():
    """Functions that symbol strings induce on the states: their composition and application tables."""
    states, symbols = range(8), range(9)
    functions = [tuple(_step(s, x)[0] for s in states) for x in symbols]
    number = {}
    for f in functions:
        number.setdefault(f, len(number))
    queue = list(number)
    for f in queue:  # grows while new compositions appear
        for g in functions:
            h = tuple(g[s] for s in f)
            if h not in number:
                number[h] = len(number)
                queue.append(h)
    known = list(number)
    compose = np.zeros((len(known), len(known)), np.uint16)
    for i, f in enumerate(known):
        for j, g in enumerate(known):
            # Closed under composition with single symbols, hence under composition.
            compose[i, j] = number[tuple(g[s] for s in f)]
    apply = np.array([list(f) for f in known], np.uint8)
    of_symbol = np.array([number[f] for f in functions], np.uint16)
    starts = np.array([[_step(s, x)[1] for x in symbols] for s in states], bool)
    return compose.ravel(), apply, of_symbol, starts.ravel()


_COMPOSE, _APPLY, _OF_SYMBOL, _STARTS = _transition_tables()
_classes: np.ndarray | None = None


def character_classes() -> np.ndarray:
    """The class of every code point, built once per process."""
    global _classes
    if _classes is None:
        by_category = {"L": LETTER, "N": NUMBER}
        table = np.fromiter((by_category.get(unicodedata.category(chr(c))[0], OTHER) for c in range(END_OF_TEXT)),
                            np.uint8, END_OF_TEXT)
        table = np.append(table, np.uint8(END))
        table[WHITE_SPACE] = SPACE
        table[0x20] = BLANK
        _classes = table
    return _classes


def _symbols(codes: np.ndarray, n: int) -> np.ndarray:
    """Automaton symbols of the first ``n`` codes; two more codes are there to look ahead."""
    classes = character_classes()[codes]
    here, after = classes[:n], classes[1:n + 1]
    symbols = np.array([S_LETTER, S_NUMBER, S_OTHER, S_WHITE, S_WHITE, S_END], np.uint8)[here]
    before_text = after <= OTHER
    symbols[(here == BLANK) & before_text] = S_JOINING_BLANK
    symbols[(here == SPACE) & before_text] = S_LAST_WHITE
    quotes = np.flatnonzero(codes[:n] == ord("'"))
    if quotes.size:
        one, two = codes[quotes + 1], codes[quotes + 2]
        symbols[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = S_SHORT_SUFFIX
        long = np.isin(one, [ord("r"), ord("v")]) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        symbols[quotes[long]] = S_LONG_SUFFIX
    return symbols


def piece_starts(codes: np.ndarray) -> np.ndarray:
    """Positions in an array of code points (texts ended by END_OF_TEXT) at which pieces start."""
    found, state, width = [], FRESH, 256
    padded = np.append(codes, np.full(2, END_OF_TEXT, codes.dtype))
    for low in range(0, len(codes), SCAN_CHARS):
        n = min(SCAN_CHARS, len(codes) - low)
        symbols = _symbols(padded[low:low + n + 2], n)
        blocks = -(-n // width)
        steps = np.full(blocks * width, S_END, np.uint8)
        steps[:n] = symbols
        # Position within a block runs down the rows, so each composition works on all blocks at once.
        steps = np.ascontiguousarray(steps.reshape(blocks, width).T)
        composed = _OF_SYMBOL[steps]
        for row in range(1, width):
            composed[row] = _COMPOSE[composed[row - 1].astype(np.int64) * len(_APPLY) + composed[row]]
        entry = np.empty(blocks, np.uint8)
        for block, total in enumerate(composed[-1].tolist()):
            entry[block] = state
            state = int(_APPLY[total, state])
        before = np.empty((width, blocks), np.uint8)
        before[0] = entry
        before[1:] = _APPLY[composed[:-1], entry]
        starts = _STARTS[before.astype(np.uint16) * 9 + steps].T.ravel()[:n]
        found.append(np.flatnonzero(starts) + low)
        if n < blocks * width:
            # Padding has moved the state on; it only occurs behind the last character.
            state = FRESH
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def split_texts(texts: list[str]) -> tuple[list[str], np.ndarray]:
    """The pieces of all texts in order, and for each text the number of its first piece (one more at the end)."""
    joined = "\n".join(texts) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32).copy()
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    codes[ends] = END_OF_TEXT
    starts = piece_starts(codes)
    at_end = np.searchsorted(starts, ends)  # every end of text is a piece of its own
    bounds = starts.tolist()
    pieces = [joined[a:b] for a, b in zip(bounds, bounds[1:])]
    pieces.append("\n")
    keep = np.ones(len(pieces), bool)
    keep[at_end] = False
    first = np.concatenate([[0], at_end - np.arange(len(texts))])
    for k in at_end[::-1].tolist():
        del pieces[k]
    return pieces, first


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge the adjacent pair of lowest rank, the leftmost first, until no pair has a rank."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    end = list(range(1, n + 1))  # where the symbol that starts here ends
    begin = list(range(-1, n))  # where the symbol before the one that starts here starts
    heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(piece[i:i + 2])) is not None]
    heapq.heapify(heap)
    gone = bytearray(n)
    while heap:
        _, i, stop = heapq.heappop(heap)
        middle = end[i]
        if gone[i] or middle >= n or end[middle] != stop or gone[middle]:
            continue
        gone[middle] = 1
        end[i] = stop
        if stop < n:
            begin[stop] = i
            if (rank := ranks.get(piece[i:end[stop]])) is not None:
                heapq.heappush(heap, (rank, i, end[stop]))
        if i and (rank := ranks.get(piece[begin[i]:stop])) is not None:
            heapq.heappush(heap, (rank, begin[i], stop))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:end[i]]])
        i = end[i]
    return ids


class PieceMemory(dict):
    """Ids of pieces as little-endian 32-bit bytes, worked out on first use; starts afresh when full."""

    def __init__(self, encode_piece, limit: int = REMEMBERED_PIECES):
        super().__init__()
        self.encode_piece, self.limit = encode_piece, limit

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        ids = self[piece] = np.array(self.encode_piece(piece), "<i4").tobytes()
        return ids


def in_chunks(texts: list[str | None], chars: int = SCAN_CHARS) -> Iterator[list[str]]:
    """Neighbouring texts together up to ``chars`` characters; a longer text alone.  NULL counts as empty."""
    chunk, size = [], 0
    for text in texts:
        text = text or ""
        if chunk and size + len(text) > chars:
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text)
    if chunk:
        yield chunk


def encode_texts(texts: list[str | None], memory: PieceMemory) -> tuple[np.ndarray, np.ndarray]:
    """All ids one after the other, and the number of ids of each text."""
    ids, counts = [], []
    for chunk in in_chunks(texts):
        pieces, first = split_texts(chunk)
        coded = [memory[p] for p in pieces]
        for a, b in zip(first.tolist(), first[1:].tolist()):
            own = b"".join(coded[a:b])
            ids.append(own)
            counts.append(len(own) // 4)
    return np.frombuffer(b"".join(ids), "<i4"), np.array(counts, np.int64)


def read_ranks(spark: SparkSession, path: str) -> list[bytes]:
    """Tokens in rank order from a file of ``base64 rank`` lines; a vocabulary, hence of bounded size."""
    rows = spark.read.text(path).where("length(value) > 0").collect() if "://" in path else open(path, encoding="ascii")
    pairs = [(r if isinstance(r, str) else r.value).split() for r in rows]
    tokens = {int(rank): base64.b64decode(token) for token, rank in (p for p in pairs if p)}
    return [tokens.get(i, b"") for i in range(max(tokens) + 1)]


_memories: dict[tuple, PieceMemory] = {}


def _memory_for(tokens: list[bytes], limit: int) -> PieceMemory:
    """One memory per worker process and vocabulary, kept between tasks."""
    key = (len(tokens), hash(tuple(tokens)), limit)
    if key not in _memories:
        ranks = {t: i for i, t in enumerate(tokens) if t}
        _memories.clear()
        _memories[key] = PieceMemory(lambda piece: merge_pairs(piece.encode(), ranks), limit)
    return _memories[key]


def _list_column(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int32, copy=False)))


def encode_column(df: DataFrame, tokens: list[bytes], key: str = "doc_id", text: str = "text",
                  remembered_pieces: int = REMEMBERED_PIECES) -> DataFrame:
    """(key, ids array<int>, ends array<int>): the token ids of every text.

    ``ends`` holds the byte offset in the UTF-8 text at which each token
    ends; ``decode_column`` uses it, also to decode a part of a text.  NULL
    and empty texts have no tokens.  Other columns of ``df`` are left out, and
    repeated rows are encoded each.  A worker takes about 200 bytes for each of
    the ``remembered_pieces``.
    """
    shared = df.sparkSession.sparkContext.broadcast(tokens)
    kind = df.schema[key].dataType.simpleString()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = _memory_for(shared.value, remembered_pieces)
        lengths = np.array([len(t) for t in shared.value], np.int64)
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                ids, counts = encode_texts(part.column(1).to_pylist(), memory)
                ends = np.concatenate([[0], np.cumsum(lengths[ids])])
                first = np.concatenate([[0], np.cumsum(counts)])[:-1]
                ends = ends[1:] - np.repeat(ends[first], counts)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), _list_column(ids, counts), _list_column(ends, counts)], ["key", "ids", "ends"])

    out = df.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")) \
        .mapInArrow(encode, f"key {kind}, ids array<int>, ends array<int>")
    return out.select(F.col("key").alias(key), "ids", "ends")


def decode_tokens(ids: np.ndarray, ends: np.ndarray, blob: np.ndarray, at: np.ndarray) -> bytes:
    """Bytes of a run of tokens; ``at`` is where each token starts in ``blob``, ``ends`` where it ends in the text."""
    if not len(ids):
        return b""
    lengths = at[ids + 1] - at[ids]
    begins = ends - lengths
    source = np.repeat(at[ids] - (begins - begins[0]), lengths)
    source += np.arange(len(source))
    return blob[source].tobytes()


def decode_column(encoded: DataFrame, tokens: list[bytes], key: str = "doc_id") -> DataFrame:
    """(key, ids, decoded binary) of the rows of ``encode_column``."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)
    kind = encoded.schema[key].dataType.simpleString()

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blob = np.frombuffer(b"".join(shared.value), np.uint8)
        at = np.concatenate([[0], np.cumsum([len(t) for t in shared.value])])
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                lists, ends = part.column(1), part.column(2)
                first = lists.offsets.to_numpy()
                ids, stops = lists.values.to_numpy(), ends.values.to_numpy()
                shift = ends.offsets.to_numpy()[0] - first[0]
                texts = [decode_tokens(ids[a:b], stops[a + shift:b + shift], blob, at)
                         for a, b in zip(first.tolist(), first[1:].tolist())]
                yield pa.RecordBatch.from_arrays([part.column(0), lists, pa.array(texts, pa.binary())],
                                                 ["key", "ids", "decoded"])

    out = encoded.select(F.col(key).alias("key"), "ids", "ends") \
        .mapInArrow(decode, f"key {kind}, ids array<int>, decoded binary")
    return out.select(F.col("key").alias(key), "ids", "decoded")


def rank_file(tokenizer_dir: str | None = None) -> str:
    """The rank file in a folder of tokenizers; TOKENIZER_DIR names the folder if none is given."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
