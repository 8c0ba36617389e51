"""Split quotas, neighbour search against brute force, SMOTE laws and the linear trainer."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reasonscope.operators import features
from reasonscope.operators.parallel import save_rows


def _rows(spark, sizes):
    rows, rid = [], 0
    for y, n in sizes.items():
        for _ in range(n):
            rows.append((rid, y))
            rid += 1
    return spark.createDataFrame(rows, "row_id long, y int")


def _vectors(spark, n_per_class=40, seed=5):
    # made-up sparse vectors over a small vocabulary, with exact duplicates and one empty row
    rng = np.random.default_rng(seed)
    vocab = [f"t{i}" for i in range(12)]
    rows, rid = [], 0
    for y in (0, 1):
        for i in range(n_per_class):
            k = rng.integers(1, 5)
            idx = sorted(rng.choice(len(vocab), size=k, replace=False))
            w = rng.random(k)
            w = w / np.linalg.norm(w)
            if i % 10 == 3:
                idx, w = [], np.array([])
            rows.append((rid, y, [vocab[j] for j in idx], [float(x) for x in w]))
            if i % 7 == 0:
                rid += 1
                rows.append((rid, y, [vocab[j] for j in idx], [float(x) for x in w]))
            rid += 1
    return spark.createDataFrame(rows, "row_id long, y int, terms array<string>, weights array<double>"), rows


def _brute_force(rows, k=5):
    out = {}
    for rid, y, t, w in rows:
        a = dict(zip(t, w))
        cands = []
        for rid2, y2, t2, w2 in rows:
            if y2 != y or rid2 == rid:
                continue
            b = dict(zip(t2, w2))
            d = math.sqrt(sum((a.get(x, 0) - b.get(x, 0)) ** 2 for x in set(a) | set(b)))
            cands.append((round(d, 9), rid2))
        out[rid] = sorted(cands)[:k]
    return out


def _dense_problem(spark, n=80, v=6, k=3, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.random((n, v)) * (rng.random((n, v)) < 0.5)
    y = rng.integers(0, k, n)
    terms = [f"w{j}" for j in range(v)]
    rows = [(i, int(y[i]), [terms[j] for j in range(v) if x[i, j]], [float(x[i, j]) for j in range(v) if x[i, j]]) for i in range(n)]
    vectors = spark.createDataFrame(rows, "row_id long, y int, terms array<string>, weights array<double>")
    vocab = spark.createDataFrame([(t,) for t in terms], "term string")
    return vectors, vocab, x, y


def _numpy_objective(w, b, x, t, alpha):
    z = t * (x @ w + b)
    loss = np.where(z >= 1, 0, np.where(z >= -1, (1 - z) ** 2, -4 * z))
    return loss.mean() + alpha / 2 * w @ w


def test_vectors_made_on_the_spot_equal_joined_ones(spark):
    texts = ["envio tarde envio", "Ñ x", "", None, "caja rota envio tarde", "caja rota"]
    df = spark.createDataFrame([(i, i % 2, t) for i, t in enumerate(texts)], "row_id long, y int, text string")
    vocab = features.fit_vocabulary(df.where("row_id != 5"), "row_id", "text").where("term != 'rota'")
    local = features.local_vocabulary(vocab.select("term", "idf"))
    found = features.with_names(features.local_vectors(df, "row_id", "text", "y", local), local)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    want = {r["row_id"]: r for r in features.training_vectors(df, "row_id", "text", "y", vocab).collect()}
    rows = found.collect()
    assert len(rows) == len(want) == len(texts)
    for r in rows:
        assert (r["y"], r["terms"]) == (want[r["row_id"]]["y"], want[r["row_id"]]["terms"])
        assert r["weights"] == pytest.approx(want[r["row_id"]]["weights"], rel=1e-12)


def test_saved_rows_leave_no_shuffle_files(spark):
    def shuffle_files():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return {f for f in files.split("\n") if "shuffle_" in f}

    before = shuffle_files()
    rows = save_rows(spark.range(1000).repartition(7).groupBy((F.col("id") % 10).alias("k")).count())
    assert not shuffle_files() - before
    assert sorted(map(tuple, rows.collect())) == [(k, 100) for k in range(10)]
