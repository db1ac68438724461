"""Joins and line dedup against brute force on small made-up inputs."""

import random

import numpy as np
import pytest
from llm.helpers import SCHEMA, WORD, documents, words

from creditflow.llm import jaccard_join, line_dedup, vector_join
from creditflow.llm.components import connected_components


def smallest_reachable(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    rng.shuffle(edges)
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    expected = smallest_reachable({n for e in edges for n in e}, edges)
    assert found == {n: low for n, low in expected.items() if n != low}


@pytest.mark.parametrize("size,percent", [(5, 80), (3, 90)])
def test_shingle_join_equals_brute_force(spark, size, percent):
    frame = documents(spark, 200)
    lower = {n: n + 32 for n in range(65, 91)}
    sets = {}
    for row in frame.collect():
        found = WORD.findall((row.text or "").translate(lower))
        sets[row.doc_id] = {tuple(found[i:i + size]) for i in range(max(len(found) - size + 1, 1))} if found else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a]
              and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    assert len(linked) > 20
    label = smallest_reachable(sets, linked)
    rows = jaccard_join.linked_documents(frame, size, percent).collect()
    assert len(rows) == frame.count()
    assert {tuple(r) for r in rows} == {(n, len(s), label[n]) for n, s in sets.items()}
    kept = jaccard_join.one_of_each_group(frame, size, percent)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(label.values()))


def test_rows_with_odd_ids_stay(spark):
    rng = random.Random(7)
    a, b, c, d = (" ".join(words(rng, 40)) for _ in range(4))
    rows = [(1, a), (1, b), (2, a), (3, f"{b} more"), (None, c), (None, a), (4, d), (4, f"{d} more"), (5, None), (5, None)]
    frame = spark.createDataFrame([(n, t, None, "s", 0, None, 0, "x") for n, t in rows], SCHEMA)
    left = [(r.doc_id, r.text) for r in jaccard_join.one_of_each_group(frame).collect()]
    assert len(left) == 6 and {(1, a), (1, b), (None, c), (None, a), (5, None)} < set(left)


def test_large_groups_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PART_DOCUMENTS", 7)
    frame = documents(spark, 150, seed=8, edit=0.3)
    whole = {tuple(r) for r in jaccard_join.linked_documents(frame).collect()}
    monkeypatch.setattr(jaccard_join, "PART_DOCUMENTS", 2_000)
    assert whole == {tuple(r) for r in jaccard_join.linked_documents(frame).collect()}


@pytest.mark.parametrize("sharing", [32, 3, 0])
def test_frequent_blocks_lose_no_link(spark, monkeypatch, sharing):
    monkeypatch.setattr(jaccard_join, "MOST_SHARING", 1 << 40)
    frame = documents(spark, 200, seed=11, edit=0.3)
    whole = {tuple(r) for r in jaccard_join.linked_documents(frame).collect()}
    monkeypatch.setattr(jaccard_join, "MOST_SHARING", sharing)
    assert whole == {tuple(r) for r in jaccard_join.linked_documents(frame).collect()}


def test_texts_with_a_common_passage_are_not_gathered(spark):
    rng = random.Random(12)
    parts = [words(rng, 40) for _ in range(61)]
    texts = [" ".join([*parts[n], *words(rng, 60), *parts[n + 1]]) for n in range(60)]  # each shares one with the next
    frame = spark.createDataFrame([(n, t, None, "s", 0, None, n, "x") for n, t in enumerate(texts)], SCHEMA)
    sketches = jaccard_join.shingle_counts(frame, 5).select("node", "n_shingles", "sketch")
    assert not jaccard_join.candidate_links(frame, sketches, 5, 80).collect()


def line_edits(a, b):
    """Edit distance of two lines in words."""
    a, b = a.split(), b.split()
    row = list(range(len(b) + 1))
    for i, word in enumerate(a, 1):
        before, row = row, [i]
        for j, other in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (word != other)))
    return row[-1]


def near_copy(rng, line):
    """A made-up variant: some words replaced, and at times one added, taken out, or both."""
    line = line.split()
    for at in rng.sample(range(len(line)), rng.randint(0, len(line) // 7 + 1)):
        line[at] = rng.choice(("new", "other"))
    kind = rng.randrange(5)
    if kind in (0, 4):
        line.insert(rng.randrange(len(line) + 1), "more")
    if kind in (1, 4):
        del line[rng.randrange(len(line))]
    return " ".join(line)


@pytest.mark.parametrize("part", [5_000, 6])
def test_repeated_lines_go(spark, monkeypatch, part):
    monkeypatch.setattr(line_dedup, "PART_LINES", part)
    rng = random.Random(3)
    lines = [" ".join(words(rng, rng.randint(6, 70))) for _ in range(90)]
    for _ in range(3):
        lines += [near_copy(rng, line) for line in rng.sample(lines, 80)]
    rng.shuffle(lines)
    pairs = [(a, b) for b in range(len(lines)) for a in range(b) if lines[a] == lines[b] or (
        longest := max(len(lines[a].split()), len(lines[b].split()))) >= 8
        and line_edits(lines[a], lines[b]) <= max(longest // 10, 1)]
    label = smallest_reachable(range(len(lines)), pairs)
    assert 60 < sum(label[n] != n for n in label) < 220
    frame = spark.createDataFrame([(n, t, None, "s", 0, None, n, "x") for n, t in enumerate(lines)], SCHEMA)
    found = line_dedup.drop_repeated_lines(frame.repartition(7))
    assert found.columns == [*frame.columns, "lines_dropped"]
    assert {r.doc_id: r.text for r in found.collect()} == {n: t if label[n] == n else "" for n, t in enumerate(lines)}
    assert not line_dedup.drop_repeated_lines(frame.limit(0)).collect()


def test_edit_distance_equals_brute_force():
    rng = random.Random(6)
    for _ in range(3_000):
        a = [rng.choice("abc") if rng.random() < 0.3 else n for n in range(rng.randint(8, 30))]
        b = near_copy(rng, " ".join(map(str, a))).split()
        a, b = sorted((list(map(str, a)), b), key=len, reverse=True)
        codes = {word: n for n, word in enumerate({*a, *b})}
        first, second = (np.array([codes[word] for word in line], np.uint64) for line in (a, b))
        least = line_edits(" ".join(a), " ".join(b))
        assert [bool(line_dedup.within_edits(first, second[None], most)[0]) for most in range(9)] == [
            least <= most for most in range(9)]


def test_lines_with_a_word_moved_go(spark):
    rng = random.Random(7)
    lines = [words(rng, n) for n in (20, 45, 120)]
    moved = [["new", *line[:-1]] for line in lines]  # one word added in front, one taken out at the end
    rows = [(n, " ".join(line), None, "s", 0, None, n, "x") for n, line in enumerate(lines + moved)]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.lines_dropped for r in found} == {n: int(n >= len(lines)) for n in range(2 * len(lines))}


def test_lines_with_words_added_on_one_side_go(spark):
    rng = random.Random(8)
    lines = [words(rng, n) for n in (20, 45, 120)]
    more = [[*words(rng, (len(line) + 2) // 10), *line] for line in lines]  # as many as are allowed, all in front
    rows = [(n, " ".join(line), None, "s", 0, None, n, "x") for n, line in enumerate(lines + more)]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.lines_dropped for r in found} == {n: int(n >= len(lines)) for n in range(2 * len(lines))}


def test_lines_with_a_changed_word_go(spark):
    rng = random.Random(4)
    lines = [words(rng, n) for n in (9, 12, 30, 80, 300, 30_000)]
    changed = [[*line[:len(line) // 2], "new", *line[len(line) // 2 + 1:]] for line in lines]
    rows = [(n, " ".join(line), None, "s", 0, None, n, "x") for n, line in enumerate(lines + changed)]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.lines_dropped for r in found} == {n: int(n >= len(lines)) for n in range(2 * len(lines))}


def test_lines_with_a_common_passage_are_not_gathered(spark):
    rng = random.Random(9)
    passages = [words(rng, n) for n in (4, 8, 30)]
    lines = [[*words(rng, rng.randint(8, 90)), *rng.choice(passages), *words(rng, rng.randint(8, 90))] for _ in range(150)]
    lines += [[word for word in words(rng, 12) for _ in range(8)] + ["the"] * 16 for _ in range(50)]  # made-up spam, hard to tell apart
    copies = [[*line, "more"] for line in lines[::40]]
    rows = [(n, " ".join(line), None, "s", 0, None, n, "x") for n, line in enumerate(lines + copies)]
    found = line_dedup.line_groups(spark.createDataFrame(rows, SCHEMA)).groupBy("group").count().collect()
    assert {r["count"] for r in found} == {2} and len(copies) <= len(found) < 2 * len(copies)


def test_nothing_is_left_of_a_copy(spark):
    rng = random.Random(5)
    a, b, c, d = (" ".join(words(rng, 20)) for _ in range(4))
    near = b.replace(" ", "  ", 1)
    texts = [f"Hi.\n{a}\n\nSo.\n{b}\nBye.", f"Hi.\n{a}\n\nSo.\n{b}\nBye.", f"Hi.\n{a}\n\nSo.\n{near}\nBye.",
             f"Hi.\n{c}\nBye.", f"Hi.\n{d}\nSo.\n{a}", None, "", "\n"]
    frame = spark.createDataFrame([(n, t, None, "s", 0, None, n, "x") for n, t in enumerate(texts)], SCHEMA)
    left = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(frame).collect()}
    assert left == dict(enumerate([texts[0], "", "", texts[3], f"Hi.\n{d}\nSo.", None, "", "\n"]))


@pytest.mark.parametrize("block", [2_048, 16])
def test_vector_join_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_join, "BLOCK_ROWS", block)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 24))
    rows = [(centres[n % 12] + rng.normal(size=24) * rng.choice([0.1, 0.3, 0.5])).astype(np.float32) for n in range(300)]
    rows += rows[:5] + [rows[7] * 1000]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [1.0, 2.0]]
    table = [(n, v.tolist()) for n, v in enumerate(rows)] + [(1000 + n, v) for n, v in enumerate(odd)]
    frame = spark.createDataFrame(table, "vec_id long, embedding array<float>")
    unit = np.array(rows, float) / np.linalg.norm(np.array(rows, float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    label = smallest_reachable(range(len(rows)), [tuple(map(int, p)) for p in np.argwhere(near)])
    expected = {(n, int(near[n].sum()), label[n], label[n] == n) for n in label} | {
        (1000 + n, 0, 1000 + n, True) for n in range(len(odd))}
    assert near.sum() > 100
    assert {tuple(r) for r in vector_join.linked_vectors(frame).collect()} == expected
    assert not vector_join.linked_vectors(frame.limit(0)).collect()
