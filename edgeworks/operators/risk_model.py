"""A learned estimate of which transactions a large payment of the same account will follow within a minute.

Boosted trees learn from what was known at each transaction: its own amount and what its account did before.  Risky
transactions are few, so they all take part in learning, with ``ORDINARY_ROWS`` ordinary ones that weigh as much as all of them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeworks.operators.transactions import TS_BUCKET_SECONDS, dedup_transactions, risk_features, task_count

#: Most transactions of each kind to learn from; scoring takes all.
ORDINARY_ROWS, RISKY_ROWS = 200_000, 200_000

_KNOWN = ["amount", "seconds_since_last", "txns_1m", "small_1m", "txns_1d", "amount_1d", "mean_before"]
_SCORED = ["txn_id", "account_id", "ts", "score"]


def risky(txns: DataFrame, large_above: float = 500.0, within_seconds: int = 60, bucket_seconds: int = TS_BUCKET_SECONDS) -> DataFrame:
    """``txn_id, risky``: whether the account's next transaction is large and comes in less than ``within_seconds``.

    An account's rows are dealt by time range; the first row of a range is also sent to the range before, so
    that its last row finds the next one there.  That is enough, as a range is longer than ``within_seconds``.
    """
    width = bucket_seconds * 1_000_000
    txns = txns.where("ts is not null")
    tasks = task_count(txns)
    rows = dedup_transactions(txns.repartition(tasks, "txn_id")).select("txn_id", "account_id", "amount", F.unix_micros("ts").alias("at"))
    own = F.floor(F.col("at") / width)
    # Only rows early in a range can follow one of the range before in time.
    sent = F.when(F.col("at") % width < within_seconds * 1_000_000, F.array(own, own - 1)).otherwise(F.array(own))
    dealt = rows.withColumn("range", F.explode(sent)).repartition(tasks, "account_id", "range")
    following = Window.partitionBy("account_id", "range").orderBy("at", "txn_id")
    soon = F.lead("at").over(following) - F.col("at") < within_seconds * 1_000_000
    large = F.lead("amount").over(following) > large_above
    return dealt.withColumn("risky", F.coalesce(soon & large, F.lit(False))).where(own == F.col("range")).select("txn_id", "risky")


def _inputs(txns: DataFrame) -> DataFrame:
    """Null and NaN numbers become a value of their own, below all others."""
    numbers = [F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None)), F.lit(-1e9)).alias(c) for c in _KNOWN]
    return risk_features(txns).select("txn_id", "account_id", "ts", *numbers)


def learn(past: DataFrame, path: str) -> bool:
    """Learn from the transactions ``past`` and save the model to ``path``, which must not exist yet.

    False, and no model, if they are all risky or all ordinary, as there is nothing to tell apart then.
    """
    labels = risky(past).select("txn_id", F.col("risky").cast("double").alias("label"))
    known = _inputs(past).repartition(task_count(past), "txn_id").join(labels, "txn_id").persist()
    try:
        count = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}  # two rows at most
        if len(count) < 2:
            return False
        limit = {0.0: ORDINARY_ROWS, 1.0: RISKY_ROWS}
        share = {label: min(1.0, limit[label] / n) for label, n in count.items()}
        weight = {label: 1000 / (n * share[label]) for label, n in count.items()}
        pick = lambda values: F.when(F.col("label") == 1, values[1.0]).otherwise(values[0.0])
        # A hash of the id chooses, so the same rows are taken however they are stored.
        draw = F.pmod(F.xxhash64("txn_id"), F.lit(1 << 30)) / (1 << 30)
        chosen = known.where(draw < pick(share)).withColumn("weight", pick(weight)).orderBy("txn_id")
        trees = GBTClassifier(maxDepth=4, maxIter=20, stepSize=0.2, seed=7, weightCol="weight")
        Pipeline(stages=[VectorAssembler(inputCols=_KNOWN, outputCol="features"), trees]).fit(chosen).save(path)
        return True
    finally:
        known.unpersist()


def score(txns: DataFrame, path: str) -> DataFrame:
    """``txn_id, account_id, ts, score`` of every transaction by the model saved at ``path``; 1 is the highest risk."""
    scored = PipelineModel.load(path).transform(_inputs(txns))
    return scored.withColumn("score", vector_to_array("probability")[1]).select(*_SCORED)


def ranking_quality(scored: DataFrame) -> float | None:
    """Probability that a random risky transaction scores above a random other one, ties counting half; None without both."""
    levels = scored.groupBy("score").agg(F.count_if("risky").alias("hits"), F.count_if(~F.col("risky")).alias("others"))
    below = F.coalesce(F.sum("others").over(Window.orderBy("score").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    won = F.sum(F.col("hits") * (F.col("below") + F.col("others") / 2))
    return levels.withColumn("below", below).agg(F.try_divide(won, F.sum("hits").cast("double") * F.sum("others"))).first()[0]
