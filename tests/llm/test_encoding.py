import hashlib
import os
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopledger.llm import byte_bpe, token_codes
from tests.llm.small_tables import ODD_TEXTS, documents, sentence


@pytest.fixture(scope="module")
def tokens():
    return byte_bpe.read_ranks(None, byte_bpe.rank_file())


@pytest.fixture(scope="module")
def reference(tokens):
    ranks = {t: i for i, t in enumerate(tokens)}
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_random_texts_encode_as_the_library_does(tokens, reference):
    draw = np.random.default_rng(3)
    letters = ["'s", "'ll", "'", "l", "a", " ", "  ", "\n", "\t", "1", "é", "!", " ", "r", "e", "日", "🙂", "́"]
    texts = ["".join(draw.choice(letters, draw.integers(0, 14))) for _ in range(3000)]
    memory = byte_bpe.PieceMemory(lambda piece: byte_bpe.merge_pairs(piece.encode(), {t: i for i, t in enumerate(tokens)})
                                  if len(piece) < 0 else reference.encode_ordinary(piece))
    ids, counts = byte_bpe.encode_texts(texts, memory)
    for text, own in zip(texts, np.split(ids, np.cumsum(counts)[:-1])):
        assert own.tolist() == reference.encode_ordinary(text), repr(text)


def test_scan_across_chunks_gives_the_same_pieces(monkeypatch):
    codes = np.frombuffer((sentence(1, 400) + "  'll  x").encode("utf-32-le"), np.uint32)
    whole = byte_bpe.piece_starts(codes)
    monkeypatch.setattr(byte_bpe, "SCAN_CHARS", 256)
    assert (byte_bpe.piece_starts(codes) == whole).all()


def test_documents_round_trip(spark, tokens, reference):
    texts = {**ODD_TEXTS, 9: sentence(2, 5000)}
    encoded = byte_bpe.encode_column(documents(spark, texts, repeated=6), tokens)
    rows = byte_bpe.decode_column(encoded, tokens).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == reference.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_empty_table_encodes_to_no_rows(spark, tokens):
    none = documents(spark, ODD_TEXTS).where("false")
    assert byte_bpe.decode_column(byte_bpe.encode_column(none, tokens), tokens).count() == 0


def test_codes_give_any_slice():
    ids = np.random.default_rng(1).choice([0, 5, 255, 256, 70_000, 2**31], 3000)
    levels = [token_codes.Level(**x) for x in token_codes.encode_levels(ids)]
    for start, stop in [(0, 3000), (511, 513), (1024, 1024), (2999, 3000), (700, 2048)]:
        assert token_codes.read_slice(levels, start, stop).tolist() == ids[start:stop].tolist()


def test_token_files_round_trip(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_codes, "SHARD_TOKENS", 100)
    texts = {**ODD_TEXTS, 9: sentence(4, 300), 10: sentence(5, 40)}
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        content = file.read()
    library = Tokenizer.from_str(content)
    library.encode_special_tokens = True
    path = scratch + "/codes"
    token_codes.write_codes(documents(spark, texts), path, content, end_id=2, partitions=3)
    rows = sorted(token_codes.read_documents(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, *sorted(k for k in texts if k is not None)]
    stream = []
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens) == (len(stream), len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        stream += ids
    assert token_codes.read_tokens(spark, path, 90, 250) == stream[90:340]


def test_digest_of_ids_matches_plain_text(spark, tokens):
    row = byte_bpe.encode_column(documents(spark, {1: "one two"}), tokens) \
        .select(F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("d"), "ids").first()
    assert row.d == hashlib.sha256(" ".join(map(str, row.ids)).encode()).hexdigest()
