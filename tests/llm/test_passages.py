"""Passage removal, rearranged texts and whitening against plain versions."""

import hashlib
import random
import re

import numpy as np
import pytest
from llm.helpers import SCHEMA, WORD, documents, words

from creditflow.llm import fill_in_middle, substring_dedup, whitening


def plain_removal(rows, window):
    """doc_id, words, words removed and text left, by looking at every window."""
    found = [(n, WORD.findall(text or "")) for n, text in rows]
    least = {}
    for n, text in found:
        for at in range(len(text) - window + 1) if n is not None else ():
            key = tuple(text[at:at + window])
            least[key] = min(least.get(key, n), n)
    out = []
    for (n, text), (_, raw) in zip(found, rows):
        gone = {at + k for at in range(len(text) - window + 1) if n is not None and least[tuple(text[at:at + window])] < n
                for k in range(window)}
        out.append((n, len(text), len(gone), None if raw is None else " ".join(w for k, w in enumerate(text) if k not in gone)))
    return out


def passage_rows(seed, window):
    """Made-up texts that share passages around the window's length, some with a changed word."""
    rng = random.Random(seed)
    pool = [words(rng, rng.choice([window - 1, window, window + 1, 3 * window])) for _ in range(8)]
    pool += [["same"] * 4 * window, ["the", "line"] * window]
    rows = []
    for n in range(90):
        text = words(rng, rng.randint(0, window))
        for passage in rng.choices(pool, k=rng.randint(0, 3)):
            passage = list(passage)
            if rng.random() < 0.3:
                passage[rng.randrange(len(passage))] = "new"
            text += passage + words(rng, rng.randint(0, 9))
        rows.append((n, rng.choice([" ", "\n", " \t"]).join(text)))
    odd = [(200, None), (201, ""), (202, " \n"), (203, "one"), (None, rows[4][1]), (None, None), (3, rows[60][1]), rows[5], rows[5]]
    return rows[::-1] + odd


@pytest.mark.parametrize("window,crowd", [(50, 20_000), (12, 20_000), (12, 2), (5, 3)])
def test_repeated_passages_go(spark, monkeypatch, window, crowd):
    monkeypatch.setattr(substring_dedup, "GROUP_STRETCHES", crowd)
    rows = passage_rows(window, window)
    frame = spark.createDataFrame([(n, t, "en", "s", 0, None, 1, "x") for n, t in rows], SCHEMA).withColumnRenamed("score", "n_words")
    found = substring_dedup.drop_repeated_passages(frame.repartition(5), window)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "size", "label", "n_words", "n_removed"]
    expected = plain_removal(rows, window)
    assert sum(r[2] for r in expected) > 500
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.text) for r in found.collect()), key=repr) == sorted(expected, key=repr)


def test_no_documents_no_passages(spark):
    frame = documents(spark, 3)
    assert not substring_dedup.drop_repeated_passages(frame.limit(0)).collect()
    short = substring_dedup.drop_repeated_passages(frame.where("n_chars < 100")).collect()
    assert short and {r.n_removed for r in short} == {0}


def plain_middle(n, text):
    """Form, units, cuts and result for one document, over code points."""
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = hashlib.sha256(f"1:{n}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    a, b = sorted(v % (len(units) + 1) for v in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, text, "plain", len(units), None, None
    p, m, s = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    form, out = ("spm", f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < 20 else ("psm", f"<P>{p}<S>{s}<M>{m}")
    return n, out, form, len(units), len(p), len(m)


def test_middles_move_and_come_back(spark):
    rng = random.Random(3)
    letters = "aZb é𝒜\n<>ßш你 .9PSM"
    texts = ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(300)] + ["a<P>b", "<", "é", "\U0010ffff" * 9]
    frame = documents(spark, 20)
    rows = [(r.doc_id, r.text) for r in frame.collect()] + [(1000 + n, t) for n, t in enumerate(texts)]
    frame = frame.union(spark.createDataFrame([(n, t, None, None, 0, "x", 1, "y") for n, t in rows[-len(texts):]], SCHEMA))
    found = fill_in_middle.fill_in_middle(frame)
    result = found.withColumn("back", fill_in_middle.restored("text", "form")).collect()
    assert sorted(tuple(r)[:6] for r in result) == sorted(plain_middle(n, t) for n, t in rows)
    assert sorted((r.doc_id, r.back) for r in result) == sorted((n, t or "") for n, t in rows)
    assert {r.form for r in result} == {"plain", "psm", "spm"}
    assert not fill_in_middle.fill_in_middle(frame.limit(0)).collect()


def test_cuts_between_characters(spark):
    frame = documents(spark, 60)
    texts = {r.doc_id: r.text or "" for r in frame.collect()}
    found = fill_in_middle.fill_in_middle(frame, salt="x", plain_percent=0, by_character=True)
    for r in found.withColumn("back", fill_in_middle.restored("text", "form")).collect():
        text = texts[r.doc_id]
        assert r.back == text and r.n_units == len(text)
        if r.form == "psm":
            assert r.text.startswith(f"<P>{text[:r.prefix_chars]}<S>")
            assert r.text.endswith(f"<M>{text[r.prefix_chars:r.prefix_chars + r.middle_chars]}")


@pytest.mark.parametrize("values", [np.arange(1, 31), [1] * 5 + [2 + 1e-9 * n for n in range(10)] + [5, 5 + 1e-13, 1e-9, 0, 0, 7e3],
                                    [3] * 12, [1, 1 + 1e-7, 1 + 2e-7, 1e-3]])
def test_eigenvectors_become_exact(values):
    rng, values = np.random.default_rng(1), np.sort(np.array(values, np.longdouble))[::-1]
    basis = np.linalg.qr(rng.normal(size=(len(values), len(values))))[0].astype(np.longdouble)
    for _ in range(3):
        basis = basis @ (1.5 * np.eye(len(values)) - 0.5 * basis.T @ basis)
    matrix = (basis * values) @ basis.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.refined_eigenvectors(matrix, np.linalg.eigh(matrix.astype(np.float32))[1])
    assert np.abs(found - values).max() < 1e-17 * float(values[0])
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-17
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-17 * float(values[0])


def test_whitened_vectors(spark):
    rng = np.random.default_rng(2)
    x = (rng.normal(size=(700, 24)) @ rng.normal(size=(24, 24))).astype(np.float32)
    x = np.concatenate([x, x[:50]])
    odd = [None, [], [float("nan")] * 24, [None] + [1.0] * 23, [float("inf")] + [0.0] * 23, [1.0, 2.0]]
    frame = spark.createDataFrame([(n, v.tolist(), 1) for n, v in enumerate(x)] + [(1000 + n, v, 0) for n, v in enumerate(odd)],
                                  "vec_id long, embedding array<float>, steps int")
    points = whitening.on_grid(frame)
    model = whitening.fit_whitening(points)
    rows = sorted(whitening.whitened(points, model).collect())
    assert [r.vec_id for r in rows] == list(range(len(x)))
    steps = np.floor(x.astype(float) * 64).astype(int)
    fit = np.unique(steps, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    assert model.n == n and model.identity_error < 1e-10
    assert [r.deviation for r in rows] == [sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, total)) for row in steps]
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1][:16], vectors[:, ::-1][:, :16]
    assert np.allclose(model.explained, values / np.trace(np.cov(fit.T, bias=True)), rtol=1e-9)
    assert np.allclose(np.abs([r.whitened for r in rows]), np.abs((steps - total / n) @ vectors / np.sqrt(values)), atol=1e-8)


def test_vectors_without_variance(spark):
    frame = spark.createDataFrame([(n, v) for n, v in enumerate([[1.0, 2.0], [1.0, 2.0], None])], "vec_id long, embedding array<double>")
    for rows in (frame, frame.limit(0)):
        points = whitening.on_grid(rows)
        assert whitening.fit_whitening(points) is None and not whitening.whitened(points, None).collect()
    flat = whitening.on_grid(spark.createDataFrame([(n, [float(n), 1.0, 1e30 * n]) for n in range(3)], "vec_id long, embedding array<double>"))
    found = whitening.whitened(flat, whitening.fit_whitening(flat)).orderBy("vec_id").collect()
    assert len(found) == 3 and all(len(r.whitened) == 1 for r in found) and found[0].deviation is None
