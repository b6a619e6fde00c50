import numpy as np
import pytest
from pyspark.sql import functions as F

from shopledger.llm import decontamination, preferences, toxicity, words
from tests.llm.small_tables import ODD_TEXTS, documents, sentence


def test_segments_match_brute_force():
    draw = np.random.default_rng(2)

    def maximal(scores, low=0):
        """The best segment, then the same to its left and right."""
        best = max(((scores[i:j].sum(), i - j, -i) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0,))
        if best[0] <= 0:
            return []
        i, j = -best[2], -best[2] - best[1]
        return maximal(scores[:i], low) + [(low + i, low + j)] + maximal(scores[j:], low + j)

    for _ in range(200):
        scores = draw.normal(-0.3, 1, draw.integers(0, 14))
        assert [s[:2] for s in toxicity.segments(scores)] == maximal(scores)


def test_toxicity_learns_made_up_insults(spark):
    texts = {i: sentence(i, 60) + (" you blorfhead and zonkish gribnak" if i % 5 == 0 else "") for i in range(400)}
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)] + [(7, None), (None, 1)], "doc_id bigint, toxic int")
    table = documents(spark, {**texts, 1000: None, 1001: "", None: "x"})
    model = toxicity.fit(table, labels)
    found = {r.doc_id: r.t for r in table.select("doc_id", toxicity.toxicity(model, "text").alias("t")).collect()}
    right = [(found[i].score >= 0.5) == (i % 5 == 0) for i in range(300, 400)]
    assert sum(right) >= 95
    spans = found[305].passages
    assert "blorfhead" in texts[305][spans[0].start:spans[-1].stop]
    assert found[1000].score < 0.5 and found[1001].score < 0.5


def test_every_toxic_passage_is_found():
    insult = ["blorfhead", "zonkish", "gribnak"]  # made-up insults
    toxic, seen = np.zeros(toxicity.SLOTS + 1), np.zeros(toxicity.SLOTS + 1)
    plain = sentence(80, 40).split()
    for word in insult + plain:
        for slots in toxicity.slots_of([word]):
            seen[slots], toxic[slots] = 100, 60 if word in insult else 10
    model = toxicity.ToxicityModel(toxic, seen, 0.1)
    once, passages = model.found(plain + insult + plain)
    assert [p[:2] for p in passages] == [(40, 43)]
    twice, passages = model.found(plain + insult + plain + insult + plain)
    assert [p[:2] for p in passages] == [(40, 43), (83, 86)]
    assert once < twice < 2 * once
    assert model.found(plain + insult[:1] * 100)[0] < once


def test_toxicity_without_labels_is_low(spark):
    table = documents(spark, ODD_TEXTS)
    model = toxicity.fit(table, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert table.where(toxicity.toxicity(model, "text")["score"] >= 0.5).count() == 0


def test_alignment_score_matches_a_plain_table():
    draw = np.random.default_rng(4)
    for _ in range(100):
        a, b = draw.integers(0, 4, draw.integers(0, 12)), draw.integers(0, 4, draw.integers(1, 8))
        table = np.zeros((len(b) + 1, len(a) + 1), int)
        for i, j in np.ndindex(len(b), len(a)):
            step = decontamination.MATCH if a[j] == b[i] else decontamination.MISMATCH
            table[i + 1, j + 1] = max(0, table[i, j] + step, table[i, j + 1] + decontamination.GAP, table[i + 1, j] + decontamination.GAP)
        assert decontamination.align(a, b)[0] == table.max() <= decontamination.most_possible(a, b)


def test_edited_benchmark_items_are_found(spark):
    items = {1: sentence(50, 30), 2: sentence(51, 25), 3: None, 4: "", 5: "two words"}
    edited = items[1].split()
    edited[4], edited[13] = "other", "words"
    del edited[20]
    texts = {**ODD_TEXTS, 10: f"{sentence(52, 300)} {' '.join(edited)} {sentence(53, 50)}", 11: items[2].upper(), 12: sentence(54, 200),
             13: "two words"}
    benchmark = spark.createDataFrame(list(items.items()) + [(2, items[2])], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.find_leaks(documents(spark, texts, repeated=11), benchmark).collect()}
    assert set(found) == {(10, 1), (11, 2)}
    assert found[11, 2].score == 1 and 0.7 < found[10, 1].score < 1
    assert abs(found[10, 1].first_word - 300) <= 1
    assert decontamination.find_leaks(documents(spark, texts), benchmark.where("false")).count() == 0


def test_edited_benchmark_items_are_found_in_many_documents(spark):
    item = sentence(70, 30)
    edited = item.split()
    for at in range(2, 30, 5):  # made-up edits that leave fewer than half of the item's n-grams
        edited[at] = "other"
    texts = {i: f"{sentence(100 + i, 40)} {' '.join(edited)} {sentence(200 + i, 40)}" for i in range(30)}
    texts |= {i: f"{sentence(100 + i, 40)} {' '.join(edited[3:7])} {sentence(200 + i, 40)}" for i in range(30, 60)}
    benchmark = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    found = decontamination.find_leaks(documents(spark, texts), benchmark).collect()
    assert sorted(r.doc_id for r in found) == list(range(30))


def _edited(draw, words: list[str], vocabulary: list[str]) -> list[str]:
    """A made-up copy: words changed, left out and put in."""
    out = []
    for word in words:
        kind = draw.choice(4, p=[0.62, 0.16, 0.08, 0.14])
        out += [[word], [draw.choice(vocabulary)], [], [word, draw.choice(vocabulary)]][kind]
    return out


@pytest.mark.parametrize("vocabulary_size,words_at_once", [(12, 1 << 19), (80, 60)])
def test_leaks_equal_an_alignment_of_all_pairs(spark, monkeypatch, vocabulary_size, words_at_once):
    monkeypatch.setattr(decontamination, "ITEM_WORDS_AT_ONCE", words_at_once)  # items in one block, or in several
    draw = np.random.default_rng(6)
    vocabulary = list(dict.fromkeys(sentence(9, 4 * vocabulary_size).split()))[:vocabulary_size]
    items = {i: list(draw.choice(vocabulary, n)) for i, n in enumerate([3, 4, 5, 5, 6, 8, 11, 15, 20, 30, 40])}
    texts = {}
    for i in range(250):
        own = items[int(draw.integers(len(items)))]
        texts[i] = " ".join([*draw.choice(vocabulary, draw.integers(0, 30)), *_edited(draw, own, vocabulary),
                             *draw.choice(vocabulary, draw.integers(0, 30))])
    texts |= {900: "alpha beta other delta epsilon"} | ODD_TEXTS
    items[99] = "alpha beta gamma delta epsilon".split()
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.score for r in decontamination.find_leaks(documents(spark, texts, repeated=900), benchmark).collect()}
    expected = {}
    for key, text in texts.items():
        hashes = words.hash_words(words.words_of(text))
        for item, own in items.items():
            score = decontamination.align(hashes, words.hash_words(own))[0] / (2 * len(own)) if len(hashes) else 0
            if score >= 0.5:
                expected[key, item] = score
    assert (900, 99) in expected and len(expected) > 200
    assert found == expected


def test_preference_pairs_share_their_prompt(spark):
    # Made-up turns.
    chosen = [("user", "Hi"), ("assistant", "Hello"), ("user", "2+2? <|end|>"), ("assistant", "4"), ("user", None)]
    rejected = [*chosen[:3], ("assistant", "5")]
    rows = [(1, side, i, *turn) for side, turns in (("chosen", chosen), ("rejected", rejected)) for i, turn in enumerate(turns)]
    rows += [rows[0], (2, "chosen", 0, "user", "same"), (2, "rejected", 0, "user", "same"), (None, "chosen", 0, "user", "x"),
             (3, "chosen", 0, None, "only")]
    rows += [(4, side, i, "user", str(i)) for i in range(600) for side in ("chosen", "rejected")]
    table = spark.createDataFrame(rows, "pair_id bigint, side string, turn bigint, role string, text string")
    found = {(r.pair_id, r.part): r for r in preferences.format_pairs(table.withColumn("part", F.lit(9))).collect()}
    one = found[1, 0]
    assert one.prompt == "<|user|>\nHi<|end|>\n<|assistant|>\nHello<|end|>\n<|user|>\n2+2? < |end|><|end|>\n"
    assert [one.chosen[s.start:s.stop] for s in one.chosen_spans] == ["4<|end|>"]
    assert [one.rejected[s.start:s.stop] for s in one.rejected_spans] == ["5<|end|>"]
    assert (found[2, 0].chosen, found[2, 0].rejected) == ("", "")
    assert found[3, 0].prompt == "" and found[3, 0].chosen == "<|user|>\nonly<|end|>\n"
    assert "".join(found[4, i].prompt for i in range(3)).count("<|user|>") == 600


def test_word_spans_hold_the_words():
    for text in [*ODD_TEXTS.values(), "İstanbul_1 ½ ﬁ a\u0301b x", sentence(60, 50)]:
        spans = words.word_spans(text or "")
        assert [text[a:b].lower() for a, b in spans] == words.words_of(text)
