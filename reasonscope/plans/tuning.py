"""Finding the swap rules' limits that agree best with hand labels."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reasonscope.operators import metrics
from reasonscope.operators import model as model_ops
from reasonscope.operators.decide import rank_reasons
from reasonscope.plans.model_store import ModelStore

#: Probability gaps to try, in hundredths.
LIMITS = tuple(range(0, 101, 5))


def swap_outcomes(training: DataFrame, model) -> Counter:
    """Number of comments by (label, first reason, second reason, rule, limit).

    ``rule`` is the place of the swap rule that fits the two reasons and ``limit`` the lowest of
    ``LIMITS`` at which it swaps them; both are None where no rule ever does. All pairs of limits can
    be judged from this table, whose size depends on the number of reasons only.
    """
    found = F.col("prediction")
    ranked = rank_reasons(training.select("categories", "COMMENTS_PREPROCESADOS"), model,
                          normalised_col="COMMENTS_PREPROCESADOS").select(
        "categories", found["predicted_clase1"].alias("first"), found["predicted_clase2"].alias("second"),
        (found["predicted_clase1_proba"] - found["predicted_clase2_proba"]).alias("gap"))
    rule = F.lit(None).cast("int")
    for place, r in enumerate(model.profile.swap_rules):
        rule = F.when((F.col("second") == r.second) & F.col("first").isin(list(r.firsts)), place).otherwise(rule)
    fires = F.array_min(F.filter(F.array(*[F.lit(n) for n in LIMITS]), lambda n: F.col("gap") <= n / F.lit(100.0)))
    counted = (ranked.withColumn("rule", rule).withColumn("limit", F.when(F.col("rule").isNotNull(), fires))
               .groupBy("categories", "first", "second", "rule", "limit").count())
    return Counter({tuple(r)[:-1]: r["count"] for r in counted.collect()})


def tune_swap_limits(spark: SparkSession, training: DataFrame, store: ModelStore, name: str = "tuned") -> DataFrame:
    """Judge every pair of limits for the current model's two swap rules and put the best pair to use.

    Returns (cost_limit, pickup_limit, swapped, accuracy, f1, best). The best pair has the largest
    support-weighted F1 to nine decimals, then the lowest limits. The model is saved with it under
    ``name`` and becomes the store's current one; ``ModelStore.undo`` goes back.
    """
    model = store.load(spark)
    outcomes, rows = swap_outcomes(training, model), []
    for limits in product(LIMITS, repeat=2):
        pairs, swapped = Counter(), 0
        for (label, first, second, rule, limit), n in outcomes.items():
            swap = limit is not None and limit <= limits[rule]
            pairs[label, second if swap else first] += n
            swapped += n * swap
        report = {r[0]: r for r in metrics.report_rows(pairs, model.labels)}
        rows.append((*limits, swapped, report["accuracy"][1], report["weighted avg"][3]))
    best = min(rows, key=lambda r: (-round(r[4], 9), r[:2]))
    rules = tuple(replace(rule, max_gap=limit / 100) for rule, limit in zip(model.profile.swap_rules, best, strict=False))
    model_ops.save(spark, replace(model, profile=replace(model.profile, swap_rules=rules)), f"{store.folder}/{name}")
    store.use(spark, name)
    return spark.createDataFrame([(*r, r is best) for r in rows],
                                 "cost_limit int, pickup_limit int, swapped long, accuracy double, f1 double, best boolean")
