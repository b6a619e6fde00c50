import itertools

import numpy as np
import pytest

import corpus_pipeline
from shopledger.llm import groups, line_runs, passages, similarity_join, vector_dedup
from tests.llm.small_tables import ODD_TEXTS, documents, sentence


def reachable(nodes, links):
    least = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (7, 7)]
    found = dict(groups.components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert found == reachable([*range(1, 41), 100, 101], links)


def test_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", 8)
    draw = np.random.default_rng(5)
    base = draw.normal(size=(12, 20))
    vectors = {i: base[i % 12] + draw.normal(size=20) * 0.12 * (i // 12) for i in range(60)}
    vectors[60], vectors[61] = vectors[3], vectors[3] * 2
    odd = {70: None, 71: [0.0] * 20, 72: [float("nan")] * 20, 73: [None] * 20, 74: [], 75: [float("inf")] * 20, 76: [1.0, 2.0]}
    rows = [(k, [float(x) for x in v], "x") for k, v in vectors.items()] + [(k, v, "x") for k, v in odd.items()]
    table = spark.createDataFrame(rows + rows[:1], "vec_id bigint, embedding array<double>, same string")
    found = {r.vec_id: r for r in vector_dedup.link_vectors(table).collect()}
    assert set(found) == {*vectors, *odd}
    unit = {k: v / np.linalg.norm(v) for k, v in vectors.items()}
    links = [(a, b) for a, b in itertools.combinations(vectors, 2) if unit[a] @ unit[b] >= 0.95]
    least = reachable(vectors, links)
    for k in vectors:
        assert found[k].n_links == sum(k in link for link in links)
        assert found[k].component_id == least[k] and found[k].kept == (least[k] == k)
    assert all(found[k].n_links == 0 and found[k].kept for k in odd)


def test_vectors_close_to_the_threshold_are_linked(spark):
    draw = np.random.default_rng(6)
    one, other = draw.normal(size=(2, 3000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    pairs = np.concatenate([one, 0.9501 * one + np.sqrt(1 - 0.9501 ** 2) * other])
    table = spark.createDataFrame([(i, v) for i, v in enumerate(pairs.tolist())], "vec_id bigint, embedding array<double>")
    assert vector_dedup.link_vectors(table).where("n_links = 0").count() == 0


def test_similar_documents_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "BLOCK_ROWS", 5)
    texts = dict(ODD_TEXTS)
    for i in range(40):  # made-up near copies: some words of a common text are changed
        words = sentence(i % 4, 120).split()
        for at in range(i // 4):
            words[at * 11] = f"new{i}x{at}"
        texts[100 + i] = " ".join(words)
    texts[200] = texts[100].upper() + " !"
    found = similarity_join.link_documents(documents(spark, texts, repeated=101)).collect()
    sets = {k: set(similarity_join.shingles(t, 5).tolist()) for k, t in texts.items()}
    links = [(a, b) for a, b in itertools.combinations([k for k in texts if k is not None and sets[k]], 2)
             if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    least = reachable([k for k in texts if k is not None], links)
    assert len(found) == len(texts)
    for row in found:
        if row.doc_id is not None:
            assert row.n_links == sum(row.doc_id in link for link in links)
            assert row.class_id == least[row.doc_id] and row.kept == (row.class_id == row.doc_id)


def test_documents_delivered_repeatedly_stay_once(spark):
    texts = {1: sentence(90, 30), 2: sentence(91, 30), None: sentence(92, 30)}
    table = documents(spark, texts, repeated=1).union(documents(spark, texts, repeated=None))
    found = corpus_pipeline.drop_similar(spark, table, "")
    assert found.columns == table.columns
    assert sorted((r.text, r.doc_id) for r in found.collect()) == sorted((t, k) for k, t in texts.items())


def test_line_runs_stay_where_they_came_first(spark):
    a, b, c, d = (sentence(i, 8) for i in range(10, 14))
    texts = {**ODD_TEXTS, 20: f"{a}\n{b}\n{c}", 21: f"{d}\n{a.upper()}\n\n{b}\nend", 22: f"{b}\n{c}\n{b}\n{c}\n{b}", 23: "end"}
    found = {(r.doc_id, r.start): r for r in line_runs.repeated_runs(documents(spark, texts, repeated=20)).collect()}
    assert {k[0] for k in found} == {21, 22}
    run = found[21, len(d) + 1]
    assert (run.n_lines, run.n_words, run.first_key) == (2, 16, 20)
    assert texts[21][run.start:run.stop] == f"{a.upper()}\n\n{b}\n"
    covered = sorted((r.start, r.stop) for r in found.values() if r.doc_id == 22)
    assert passages.without_spans(texts[22], [{"start": x, "stop": y} for x, y in covered]) == ""


def _plain_runs(texts: dict, min_words: int) -> list[tuple]:
    """The longest earlier repeat at every line, without those inside another."""
    order = sorted(texts, key=lambda k: (k is None, k or 0))
    lines = {k: line_runs.lines_of(texts[k]) for k in order}
    found = []
    for n, key in enumerate(order):
        reached, own = -1, [x[-1] for x in lines[key]]
        for i in range(len(own)):
            best, first = 0, None
            for source in order[:n + 1]:
                other = [x[-1] for x in lines[source]]
                for j in range(len(other) if source != key else i):
                    same = 0
                    while i + same < len(own) and j + same < len(other) and own[i + same] == other[j + same]:
                        same += 1
                    if same > best:
                        best, first = same, source
            if best and i + best > reached:
                reached = i + best
                words = lines[key][i + best - 1][4] - lines[key][i][3]
                if words >= min_words:
                    found.append((key, lines[key][i][1], lines[key][i + best - 1][2] + 1, best, words, first))
    return found


@pytest.mark.parametrize("seed,min_words", [(1, 1), (2, 5), (3, 8)])
def test_line_runs_match_brute_force(spark, seed, min_words):
    draw = np.random.default_rng(seed)
    lines = [sentence(i, 1 + i % 3) for i in range(8)]
    texts = {int(k): "\n".join(lines[i] for i in draw.integers(0, 3 + k % 6, draw.integers(0, 25))) for k in range(20)}
    texts |= {30: texts[3] + "\n\n" + texts[5], 31: "\n".join([lines[0]] * 40), 32: "\n".join([lines[0]] * 23), None: texts[7] + "\n" + texts[9]}
    found = [(r.doc_id, r.start, r.stop, r.n_lines, r.n_words, r.first_key)
             for r in line_runs.repeated_runs(documents(spark, texts, repeated=5), min_words=min_words).collect()]
    assert sorted(found, key=str) == sorted(_plain_runs(texts, min_words), key=str)


def test_a_run_is_whole_though_its_parts_stand_in_other_places(spark):
    texts = {1: "b1 b2\nc1 c2", 2: "a1 a2\nb1 b2\nc1 c2", 3: "a1 a2\nb1 b2\nc1 c2"}
    assert [(r.doc_id, r.n_lines, r.n_words, r.first_key) for r in line_runs.repeated_runs(documents(spark, texts)).collect()] \
        == [(3, 3, 6, 2)]


def test_passages_within_lines_are_found(spark):
    shared = sentence(30, 60)
    texts = {**ODD_TEXTS, 20: f"{sentence(31, 30)}. {shared} {sentence(32, 9)}", 21: f"{sentence(33, 20)} {shared.title()}, {sentence(34, 30)}",
             22: sentence(35, 90)}
    table = documents(spark, texts, repeated=21)
    found = passages.repeated_passages(table).collect()
    assert [(r.doc_id, r.first_key) for r in found] == [(21, 20)]
    assert texts[21][found[0].start:found[0].stop].lower() in shared and found[0].n_words >= 25
    cut = {r.doc_id: r.text for r in passages.remove_spans(table, passages.repeated_passages(table)).collect()}
    assert len(cut[21]) < len(texts[21]) and all(cut[k] == texts[k] for k in texts if k != 21)


def _compare_with_all_runs(spark, texts: dict, repeated: int) -> set:
    """Compare the passages with all runs of 25 words; the documents that have any."""
    found = passages.repeated_passages(documents(spark, texts, repeated=repeated)).collect()
    seen, expected = set(), {}
    for k in sorted(texts, key=lambda k: (k is None, k)):
        words = (texts[k] or "").lower().split()
        for i in range(len(words) - 24):
            run = tuple(words[i:i + 25])
            if run in seen:
                expected.setdefault(k, set()).update(range(i, i + 25))
            seen.add(run)
    covered = {}
    for r in found:
        first = len(texts[r.doc_id][:r.start].split())
        covered.setdefault(r.doc_id, set()).update(range(first, first + r.n_words))
        assert len(texts[r.doc_id][r.start:r.stop].split()) == r.n_words
    assert covered == expected
    return set(covered)


def test_repeated_passages_match_brute_force(spark):
    menu = "\n".join(sentence(300, 40).split())  # made-up list of one-word lines
    texts = {**ODD_TEXTS, 20: f"{sentence(301, 30)}\n{menu}\n{sentence(302, 9)}", 21: f"{sentence(303, 20)}\n{menu}\n{sentence(304, 30)}",
             22: "again " * 60}
    for i in range(30):  # made-up copies of 20 to 34 words within a line
        part = sentence(400 + i, 20 + i // 2)
        texts[100 + i], texts[200 + i] = f"{sentence(500 + i, i)} {part} {sentence(600 + i, 9)}", f"{sentence(700 + i, 12)} {part.upper()}"
    assert {21, 22, 229} <= _compare_with_all_runs(spark, texts, repeated=21)


def test_copied_lines_match_brute_force(spark):
    draw = np.random.default_rng(5)
    lines = [sentence(800 + i, 3 + 4 * (i % 9)) for i in range(40)]
    texts = {}
    for k in range(25):  # made-up documents that copy a few lines in order, some with a changed word
        start = int(draw.integers(0, 34))
        own = lines[start:start + int(draw.integers(1, 7))]
        if k % 3 == 0:
            own[-1] = f"new{k} " + own[-1]
        texts[k] = f"{sentence(900 + k, k)}\n\n" + "\n".join(own)
    texts |= {30: texts[4], 31: texts[4] + "\n" + texts[4].upper(), None: texts[5]}
    assert {30, 31, None} <= _compare_with_all_runs(spark, texts, repeated=31)


def test_empty_tables_have_no_duplicates(spark):
    none = documents(spark, {1: "a"}).where("false")
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    for found in (similarity_join.link_documents(none), line_runs.repeated_runs(none), passages.repeated_passages(none),
                  vector_dedup.link_vectors(vectors)):
        assert found.count() == 0
