"""Batch jobs over card transactions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeworks.operators import risk_model
from edgeworks.operators import transactions as txn
from edgeworks.session import work_dir
from edgeworks.sources.tables import read_table


def _txns(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "transactions")


def transaction_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per transaction id, redelivered copies removed."""
    return txn.dedup_transactions(_txns(spark, folder))


def account_transaction_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, total, extremes, refunds and time range per account."""
    return txn.account_summary(_txns(spark, folder))


def account_minute_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions and amount per account per one-minute event-time window."""
    return txn.minute_spend(_txns(spark, folder))


def account_daily_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions, amount and refunds per account per UTC day."""
    return txn.daily_spend(_txns(spark, folder))


def keyed_transaction_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Per account, every row numbered in transaction-id order with a running amount."""
    return txn.keyed_sequence(_txns(spark, folder))


def small_then_large_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """A payment under 1.00 directly followed within a minute by one over 500.00."""
    return txn.small_then_large(_txns(spark, folder))


def transaction_risk_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction with what its account did before it, as input for fraud rules and models."""
    return txn.risk_features(_txns(spark, folder))


def fraud_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """The newest day's transactions with the risk that a large payment follows within a minute.

    The model learns from all days before, is saved, and scores with what was known at each transaction.  How well
    it ranks the newest day goes to the log.  All scores are 0 if no earlier transaction was risky.
    """
    base = work_dir(spark, "fraud_risk_model")
    txns = _txns(spark, folder).where("ts is not null")
    day = F.floor(F.unix_seconds("ts") / 86400)
    newest = txns.agg(F.max(day)).first()[0]
    if newest is None:
        return spark.createDataFrame([], "txn_id bigint, account_id bigint, ts timestamp, score double, risky boolean")
    if risk_model.learn(txns.where(day < newest), f"{base}/model"):
        scored = risk_model.score(txns, f"{base}/model")
    else:
        scored = txn.dedup_transactions(txns).select("txn_id", "account_id", "ts", F.lit(0.0).alias("score"))
    scored.where(day == newest).join(risk_model.risky(txns.where(day == newest)), "txn_id").write.parquet(f"{base}/scores")
    scores = spark.read.parquet(f"{base}/scores")
    logging.getLogger(__name__).info("ranking quality on the newest day: %s", risk_model.ranking_quality(scores))
    return scores
