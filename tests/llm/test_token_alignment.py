"""Token alignment against links found one token after the other."""

from __future__ import annotations

import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from shopledger.llm import token_alignment
from tests.llm.small_tables import ODD_TEXTS, documents, sentence


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as file:
        tokenizer_json = file.read()
    with open(f"{folder}/piece_bpe_32k.model", "rb") as file:
        return tokenizer_json, file.read()


def _spans(ids: list[int], tokens: list[bytes]) -> list[tuple[int, int, int]]:
    out, at = [], 0
    for i in ids:
        out.append((at, at + len(tokens[i]), i))
        at += len(tokens[i])
    return out


def _aligned(texts: dict, tokenizer_json: str, model: bytes) -> list[tuple]:
    first = Tokenizer.from_str(tokenizer_json)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=model)
    first_tokens, second_tokens = token_alignment.byte_level_tokens(tokenizer_json), token_alignment.piece_tokens(model)
    found, counts = {}, Counter()
    for key, text in texts.items():
        found[key] = ([], [], [], [])
        if not text:
            continue
        a = _spans(first.encode(" " + text, add_special_tokens=False).ids, first_tokens)
        b = _spans(second.encode(text), second_tokens)
        if any(b"".join(v[i] for _, _, i in s) != (" " + text).encode() for s, v in ((a, first_tokens), (b, second_tokens))):
            continue
        links = [(i, j) for low, high, i in a for start, stop, j in b if start < high and stop > low]
        cuts = sorted({0} | {stop for _, stop, _ in a} & {stop for _, stop, _ in b})
        groups = ["|".join(",".join(str(i) for low, _, i in s if start <= low < stop) for s in (a, b))
                  for start, stop in zip(cuts, cuts[1:])]
        found[key] = (a, b, groups, links)
        counts.update(set(links))
    best = {}
    for (i, _), n in counts.items():
        best[i] = max(n, best.get(i, 0))
    return [(key, len(a), len(b), len(groups), len(links), sum(counts[x] == best[x[0]] for x in links),
             sum(counts[x] for x in links), ";".join(groups)) for key, (a, b, groups, links) in found.items()]


@pytest.mark.parametrize("common_pairs", [1 << 19, 20])
def test_alignment_equals_plain_links(spark, tokenizers, common_pairs):
    texts = ODD_TEXTS | {i: sentence(i, 5 + i) for i in range(100, 130)} | {
        200: "aaaaaaa aa aaaaaaaaaa", 201: "the end <|endoftext|> </s> of it", 202: "a ▁ that turns into a space", 203: "tab\tand  two",
        204: "\x00 \x7f é é", 205: sentence(5, 3000), 206: "x" * 3000}
    got = token_alignment.align_tokens(documents(spark, texts).repartition(3), *tokenizers, common_pairs=common_pairs).collect()
    assert sorted(map(tuple, got), key=str) == sorted(_aligned(texts, *tokenizers), key=str)


def test_no_documents(spark, tokenizers):
    assert token_alignment.align_tokens(documents(spark, {}), *tokenizers).collect() == []
    blank = token_alignment.align_tokens(documents(spark, {1: None, 2: ""}), *tokenizers).collect()
    assert sorted(map(tuple, blank)) == [(1, 0, 0, 0, 0, 0, 0, ""), (2, 0, 0, 0, 0, 0, 0, "")]


def test_repeated_documents_count_each(spark, tokenizers):
    once = token_alignment.align_tokens(documents(spark, {1: "hello"}), *tokenizers).first()
    twice = token_alignment.align_tokens(documents(spark, {1: "hello"}, repeated=1), *tokenizers).collect()
    assert [r.count_sum for r in twice] == [2 * once.count_sum] * 2
