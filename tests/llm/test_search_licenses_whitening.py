"""Ranked search, license scan and whitening against brute force, on made-up rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reasonscope.llm import jobs, lexical_search, licenses, whitening

SCHEMA = "doc_id long, text string, score string, id string, `a b` string, label map<string,int>"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _docs(spark, texts):
    """Rows with columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "y", "z", {"n": 1}) for i, t in enumerate(texts)], SCHEMA)


def _terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def _ranked(texts, items, k):
    """Every document scored for every item, the slow way."""
    counts = [Counter(_terms(t)) for t in texts]
    filled = [c for c in counts if c]
    n_docs, length = len(filled), sum(c.total() for c in filled)
    holding = Counter(term for c in filled for term in c)
    found = {}
    for item, text in items:
        scores = []
        for doc, own in enumerate(counts):
            score = 0
            for term in set(_terms(text)) & set(own):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1)))
                norm = 10 + 90 * own.total() * n_docs // length
                score += weight * (10**9 * own[term] // (1000 * own[term] + 8 * norm))
            if score > 0:
                scores.append((-score, doc))
        found[item] = [(doc, -score) for score, doc in sorted(scores)[:k]]
    return found


def test_search_ranks_like_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)] + ["Ünï", "ñandú", "X9"]
    common = [1 / (i + 1) for i in range(len(words))]
    texts = [" ".join(rng.choices(words, common, k=int(10 ** rng.uniform(0, 2.7)))) for _ in range(400)]
    texts += [texts[0], texts[0].upper(), None, "", " .,;\n", "w0-w1_w2", " ".join(words * 40)]
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(30)] + [(30, texts[5]), (31, None), (32, "absent"), (33, "")]
    table = spark.createDataFrame([*items, items[0]], "item_id long, text string").withColumn("rank", F.lit("x"))
    rows = lexical_search.rank_documents(_docs(spark, texts).repartition(3), table, 10).collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r["item_id"], r["rank"])):
        got.setdefault(r["item_id"], []).append((r["doc_id"], r["score"]))
        assert r["rank"] == len(got[r["item_id"]])
    assert got == {item: best for item, best in _ranked(texts, items, 10).items() if best}


def test_bounds_never_fall_below_scores(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices([f"w{i}" for i in range(60)], k=rng.randint(1, 200))) for _ in range(200)]
    index = lexical_search.build_index(_docs(spark, texts)).persist()
    queries = lexical_search.Queries([(0, texts[0]), (1, "w1 w2 w3")])
    documents, length = queries.count(index)
    positive = 0
    rows = index.toArrow().combine_chunks().to_batches()[0]
    for i in range(rows.num_rows):
        group = lexical_search.Group(lexical_search._row(rows, i), queries, documents, length)
        for terms in queries.terms:
            weights = queries.weights[terms]
            exact = group.scores(np.arange(len(group.ids)), terms, weights)
            assert (group.bounds(terms, weights) >= exact).all()
            positive += np.count_nonzero(exact)
    assert positive > 100


def test_search_of_nothing(spark):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.rank_documents(_docs(spark, []), items).count() == 0
    assert lexical_search.rank_documents(_docs(spark, [None, "c"]), items).count() == 0
    assert lexical_search.rank_documents(_docs(spark, ["a"]), items.limit(0)).count() == 0


LICENSED = {
    "Released under the MIT License.": {"mit"},
    "SPDX-License-Identifier: Apache-2.0": {"apache-2"},
    "This is licensed under the terms of the GNU Lesser General Public License, version 3": {"lgpl-3"},
    "Text is available under the Creative Commons Attribution-ShareAlike 4.0 licence": {"cc-by-sa"},
    "photo: CC BY-NC-SA 4.0": {"cc-by-nc", "cc-by-nc-sa"},
    "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated "
    "documentation files (the \"Software\")": {"mit"},
    "see https://opensource.org/licenses/BSD-3-Clause": {"bsd-3-clause"},
    "Mozilla Public License 2.0": {"mpl-2"},
    "Ich komme mit dem Bus; a driving license; apache helicopters; python snakes": set(),
}


def test_licenses_of_known_statements(spark):
    assert len(licenses.rules()) > 250
    got = {r["doc_id"]: {d["label"] for d in r["detections"]} for r in licenses.find_licenses(_docs(spark, list(LICENSED))).collect()}
    assert [got[i] for i in range(len(LICENSED))] == list(LICENSED.values())


def test_enclosed_detections_are_suppressed_unless_surer():
    first, last = np.array([0, 1, 2, 2, 8]), np.array([5, 3, 9, 9, 9])
    assert licenses.outermost(first, last, np.array([0.9, 0.6, 0.6, 0.6, 0.9])).tolist() == [True, False, True, False, True]


def test_set_phrases_are_all_counted(spark, tmp_path):
    rng = random.Random(5)
    words = "under the mit license apache version 2 cc by nc x".split()
    texts = [" ".join(rng.choices(words, k=rng.choice((3, 50, 4000)))) for _ in range(60)]
    texts += ["under the MIT License " * 3, "a\nunder,the mit-license", "CC BY-NC", None, "", " ! ", "underthe mit license"]
    _docs(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in jobs.scan_licenses(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        own, places, labels = _terms(text), [], set()
        for phrase, label in licenses.PHRASES.items():
            parts = phrase.split()
            at = [k for k in range(len(own)) if own[k : k + len(parts)] == parts]
            places += at
            labels |= {label} if at else set()
        assert (rows[i]["n_words"], rows[i]["n_base"]) == (len(own), len(places))
        assert (rows[i]["first_word"], rows[i]["last_word"]) == ((min(places), max(places)) if places else (None, None))
        assert rows[i]["base_labels"] == ",".join(sorted(labels)) and labels <= set(rows[i]["labels"].split(",")) | {""}
        assert 0 <= rows[i]["score"] <= 1 and (rows[i]["score"] == 1 or not places)


def _vectors(spark, vectors, shuffled=3):
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)],
                                 "vec_id long, embedding array<float>, n string").repartition(shuffled)


def test_whitening_is_exact(spark):
    random_ = np.random.default_rng(6)
    x = (random_.normal(size=(500, 12)) * np.linspace(3, 0.01, 12) + 5).astype(np.float32)
    vectors = [*x.tolist(), x[0].tolist(), None, [None] * 12, [math.nan] * 12, [math.inf] * 12, [1.0], []]
    rows = sorted(whitening.whiten(_vectors(spark, vectors), 8).collect(), key=lambda r: (r["vec_id"], r["component"]))
    whole = np.floor(np.vstack([x, x[:1]]).astype(float) * 1024).astype(int) + 100000
    n, sums = len(whole), whole.sum(axis=0)
    covariance = np.cov(whole.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
    assert [(r["vec_id"], r["component"]) for r in rows] == [(i, c) for i in range(n) for c in range(1, 9)]
    white = np.array([r["whitened"] for r in rows]).reshape(n, 8)
    expected = (whole - sums / n) @ axes / np.sqrt(values)
    assert np.abs(white - expected * np.sign((white * expected).sum(axis=0))).max() < 1e-7
    assert np.allclose([r["explained"] for r in rows[:8]], values / np.trace(covariance), rtol=1e-10)
    assert [int(r["deviation"]) for r in rows[::8]] == [sum(int(v) ** 2 for v in n * own - sums) for own in whole]
    assert {r["n"] for r in rows} == {n} and len({r["identity_error"] for r in rows}) == 1 and rows[0]["identity_error"] < 1e-9


def test_repeated_eigenvalues_and_flat_directions():
    axes, _ = np.linalg.qr(np.random.default_rng(7).normal(size=(9, 9)))
    spectrum = np.array([5, 5, 5, 2, 2 - 1e-9, 1, 1e-3, 0, 0])
    values, vectors = whitening.leading_eigenpairs(axes * spectrum @ axes.T, 9)
    assert np.allclose(values, spectrum[:7], atol=1e-12)
    assert np.abs(vectors.T @ vectors - np.eye(7)).max() < 1e-12
    assert np.abs((axes * spectrum @ axes.T) @ vectors - vectors * values).max() < 1e-12


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3, [[]]])
def test_nothing_varies(spark, vectors):
    assert whitening.whiten(_vectors(spark, vectors, 1)).count() == 0
