"""Classifiers, language models, mixing and packing on made-up inputs."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from llm.helpers import SCHEMA, WORD, documents, labels, words

from creditflow.llm import (curriculum_mix, domain_score, packing, perplexity_filter, quality_rules,
                            text_arrays, toxicity, url_filter, word_model)

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def labelled(spark):
    """Good, junk and (invented) abusive texts with their labels."""
    rng, rows, marks = random.Random(6), [], []
    for n in range(600):
        text = words(rng, rng.randint(60, 120))
        junk, rude = n % 5 == 1, n % 5 == 2
        if junk:
            text = [w + rng.choice(["###", "$$$", "%%%"]) for w in text]
        if rude:
            for _ in range(6):
                text.insert(rng.randrange(len(text)), rng.choice(["zorgface", "grubhead", "blatherskite"]))
        rows.append((n, " ".join(text), "en", "s", 0, None, None, None))
        marks.append((n, int(not junk), int(rude)))
    odd = [(1000, None, None, None, None, None, None, None), (1001, "", None, None, 0, None, None, None)]
    return spark.createDataFrame(rows + odd, SCHEMA).repartition(4), labels(spark, marks)


def test_text_counts_equal_a_plain_version(spark):
    texts = [r.text for r in documents(spark, 60).collect()] + ["a b c a b c", "x #|x\n\n x\nx #|x\n", "q\n", "\n"]
    expected = []
    for text in texts:
        found, seen, repeated = WORD.findall(text or ""), set(), 0
        for line in (text or "").split("\n"):
            repeated += bool(WORD.search(line)) and line in seen
            seen.add(line)
        runs = Counter(zip(found, found[1:], found[2:]))
        inside = {i + k for i in range(len(found) - 2) if runs[tuple(found[i:i + 3])] > 1 for k in range(3)}
        expected.append([len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text or ""), repeated, len(inside)])
    parts = [quality_rules.text_counts(part) for part in text_arrays.text_slices(pa.array(texts), 3000)]
    assert np.concatenate([np.array(p).T for p in parts]).tolist() == expected


def test_quality_verdict(labelled):
    frame, marks = labelled
    rows = quality_rules.judge_quality(frame, quality_rules.fit_quality(frame, marks)).collect()
    good = {r.doc_id: bool(r.quality) for r in marks.collect()}
    assert len(rows) == 602
    assert np.mean([r.kept == good[r.doc_id] for r in rows if r.doc_id in good]) > 0.98
    assert all(r.base_failed and not r.kept and r.n_words == 0 for r in rows if r.doc_id >= 1000)


def test_toxicity_on_rows_the_model_has_not_seen(labelled):
    frame, marks = labelled
    model = toxicity.fit_toxicity(frame, marks.where("doc_id < 450"))
    rude = {r.doc_id: r.toxic for r in marks.collect()}
    rows = toxicity.score_toxicity(frame, model).collect()
    assert all(0 <= r.score <= 1 for r in rows) and len(rows) == 602
    assert np.mean([r.predicted == rude[r.doc_id] for r in rows if 450 <= r.doc_id < 1000]) > 0.95
    left = toxicity.drop_toxic(frame, model)
    assert left.columns == frame.columns and left.count() == sum(r.predicted == 0 for r in rows)


def test_models_without_labels_keep_everything(labelled, spark):
    frame, marks = labelled
    none = marks.limit(0)
    assert {r.predicted for r in toxicity.score_toxicity(frame, toxicity.fit_toxicity(frame, none)).collect()} == {0}
    judged = quality_rules.judge_quality(frame, quality_rules.fit_quality(frame, none)).collect()
    assert all(r.kept != r.base_failed for r in judged)
    assert domain_score.score_by_cross_entropy(frame, none).count() == 602
    assert not perplexity_filter.filter_by_perplexity(frame.limit(0), none).collect()


def test_language_models(labelled):
    frame, marks = labelled
    good = {r.doc_id: bool(r.quality) for r in marks.collect()}
    rows = perplexity_filter.filter_by_perplexity(frame, marks).collect()
    assert len(rows) == 602 and np.mean([r.kept == good[r.doc_id] for r in rows if r.doc_id in good]) > 0.95
    assert all(r.kept for r in rows if r.doc_id >= 1000)
    scores = {r.doc_id: r.score for r in domain_score.score_by_cross_entropy(frame, marks).collect()}
    assert max(scores[n] for n in good if good[n]) < min(scores[n] for n in good if not good[n])


def test_kneser_ney_probabilities_add_up(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["a", "b", "ж", "щ", "d", "e"], [9, 5, 3, 2, 1, 1], k=12)) for _ in range(40)]
    frame = spark.createDataFrame([(t, n % 2) for n, t in enumerate(texts)], "text string, model int")
    vocabulary, others = word_model.learn_vocabulary(frame)
    assert (len(vocabulary), others) == (6, 0)
    counts = word_model.count_pairs(frame, vocabulary, 3)
    table, every = counts.toArrow(), np.arange(word_model.WORDS, dtype=np.uint32)
    for model, smoothing in enumerate(word_model.fit_smoothing(counts, 2)):
        expected = Counter(p for t in texts[model::2] for p in zip(["", *t.split()], t.split()))
        parts = table.filter(pa.compute.equal(table.column("model"), model))
        assert sorted(word_model._unpacked(parts)[1].tolist()) == sorted(expected.values())
        for before in (0, 3, word_model.UNKNOWN, word_model.BEGINNING):
            pairs = every | np.uint32(before << 16)
            times = sum(word_model._times_in(pairs, parts.slice(n, 1), model) for n in range(len(parts)))
            assert abs((2 ** -word_model.pair_bits(pairs, times, smoothing)).sum() - 1) < 1e-9


def test_shards_and_frequent_pairs_change_nothing(labelled, monkeypatch):
    frame, marks = labelled
    whole = {r.doc_id: r.score for r in domain_score.score_by_cross_entropy(frame, marks).collect()}
    monkeypatch.setattr(word_model, "SHARD_PAIRS", 5_000)
    monkeypatch.setattr(word_model, "MOST_FREQUENT", 1)
    parts = {r.doc_id: r.score for r in domain_score.score_by_cross_entropy(frame.repartition(3), marks).collect()}
    assert whole == pytest.approx(parts)


def test_trained_documents_are_scored_like_others(spark):
    """On the small test tables: what the filter drops, and whether a label's use in training shows."""
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    frame, marks = (spark.read.parquet(f"{base}/{name}.parquet") for name in ("documents", "labels"))
    good = {r.doc_id: r.quality for r in marks.collect()}
    kept = {r.doc_id: r.kept for r in perplexity_filter.filter_by_perplexity(frame, marks.where("doc_id % 2 = 0")).collect()}
    held = lambda quality: np.mean([kept[n] for n, q in good.items() if q == quality and n % 2])
    print("kept of held-back documents: good", held(1), "bad", held(0))
    assert held(1) > 0.95 and held(0) < 0.5
    scores = {r.doc_id: r.score for r in domain_score.score_by_cross_entropy(frame, marks.where("doc_id % 2 = 0")).collect()}
    median = lambda quality, odd: np.median([scores[n] for n, q in good.items() if q == quality and n % 2 == odd and scores[n] is not None])
    print("median scores: trained", median(1, 0), "held back", median(1, 1), "bad", median(0, 1))
    assert abs(median(1, 0) - median(1, 1)) < 0.25 * abs(median(0, 1) - median(1, 1))


def test_word_order_counts(spark):
    rng = random.Random(8)
    texts = [" ".join(f"{w} {w}s" for w in rng.choices(["ba", "ce", "di", "fo", "gu", "жу"], k=40)) for _ in range(60)]
    mixed = [" ".join(rng.sample(text.split(), 80)) for text in texts[:20]]
    frame = spark.createDataFrame([(n, t, "en", "s", 0, None, n, None) for n, t in enumerate(texts + mixed)], SCHEMA)
    scores = {r.doc_id: r.score for r in domain_score.score_by_cross_entropy(
        frame, labels(spark, [(n, 1, 0) for n in range(30)])).collect()}
    assert max(scores[n] for n in range(60)) < min(scores[n] for n in range(60, 80))


def test_url_rules(spark):
    urls = ["http://www.Example.com/en/a?x", "https://example.com/en/", "https://a.example.com/fr/1#t", "http://x.net/es/1",
            "http://notnet/es/1", "x.com/en/", None, "http://com", "http://b.org/de/1", "see http://q.net/fr/?u=http://com/"]
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = url_filter.judge_urls(frame, url_filter.fit_urls(url_filter.labelled_urls(frame))).orderBy("page_id").collect()
    assert [r.rule for r in rows] == ["www.example.com/en/", "example.com/en/", "com/", "net/es/", None, None, None, None,
                                      None, "net/fr/"]
    assert [(r.host, r.path) for r in rows[:2] + rows[5:8]] == [
        ("www.example.com", "/en/a"), ("example.com", "/en/"), ("", ""), ("", ""), ("com", "")]
    assert {r.verdict for r in rows} == {"allow", "block"}


def test_mix_meets_its_targets(spark):
    rng = random.Random(9)
    sources = ["a"] * 700 + ["b"] * 300 + ["c"] * 200 + [None] * 60
    frame = spark.createDataFrame([(n, " ".join(["w"] * rng.randint(1, 40)), "en", s, 0, "x", 1, "y")
                                   for n, s in enumerate(sources)] + [(5000, None, "en", "a", 0, None, None, None)], SCHEMA)
    schedule = curriculum_mix.repeating_schedule(frame, (1.0, 2.0, 9.0))
    rows = curriculum_mix.training_positions(frame, schedule).collect()
    assert rows == curriculum_mix.training_positions(frame.repartition(7), schedule).orderBy("doc_id").collect() or \
        {(r.doc_id, r.copies) for r in rows} == {
            (r.doc_id, r.copies) for r in curriculum_mix.training_positions(frame.repartition(7), schedule).collect()}
    total = sum(r.size for r in rows)
    assert abs(sum({r.source: r.target for r in rows}.values()) - total) < 1e-6 * total
    for source in set(sources):
        part = [r for r in rows if r.source == source]
        taken = sum(r.size * r.copies for r in part)
        assert abs(taken - part[0].target) <= 0.03 * part[0].target + 40
        assert part[0].target <= 3 * part[0].source_size + 1e-6 and max(r.copies for r in part) <= 3
    assert all(0 <= p <= 1 for r in rows for p in r.positions)
    # the first source is phased out: its mean position is early
    assert np.mean([p for r in rows if r.source == "a" for p in r.positions]) < 0.45
    mixed = curriculum_mix.mixed_documents(frame, schedule)
    assert mixed.columns == frame.columns and mixed.count() == sum(r.copies for r in rows)


def test_packing_is_whole_and_tight(spark):
    frame = documents(spark, 150)
    tokenizer = packing.Tokenizer.from_file(TOKENIZER)
    rows = packing.pack_documents(frame, TOKENIZER, capacity=256).collect()
    texts = [(r.doc_id, r.text) for r in frame.collect()]
    lengths = Counter()
    for doc, text in texts:
        lengths[doc] += len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
    found, bins = Counter(), {}
    for r in rows:
        found[r.doc_id] += r.length
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert found == lengths
    for places in bins.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(bins) <= -(-sum(lengths.values()) // 256) * 1.02 + 1
    assert not packing.pack_documents(frame.limit(0), TOKENIZER).collect()


def test_chunked_tokenization_equals_the_tokenizer():
    tokenizer = packing.ChunkTokenizer(open(TOKENIZER, encoding="utf-8").read())
    texts = ["ΟΔΟΣ. İ. İstanbul it's IT'S l'été, a.b", "a\x1cb c\xa0d\x85e", "", " ", "x<|endoftext|> ﬁ Ⅷ 12.5", "你好 世界。 ǅ ẞ. क़."]
    plain = [tokenizer._tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    for _ in range(2):
        assert [ids.tolist() for ids in tokenizer.ids(pa.array([*texts, None]))] == [*plain, []]


def test_two_pieces_replace_the_smallest_when_they_fit_more_tightly():
    counts = np.zeros(11, np.int64)
    counts[[6, 3, 2]] = 1, 1, 2  # greedy takes 6 and 3, then two of 2 fill the gap that 3 leaves
    assert packing.fill(counts, 10) == [6, 2, 2]
