"""A fraud classifier trained on investigation outcomes, scoring every loaded transaction.

Features use only the transaction itself, its bound client and account
versions and the card's earlier transactions (previous row, uses in the last
hour), never case data.  Card look-backs are computed on time-bucketed
windows (``ledgerlake.operators.series``), so a hot card is spread over many
tasks.  Labels are the final outcomes of closed cases; the labelled rows are
split by a hash of ``trans_id`` into training (80%) and hold-out (20%), and a
gradient-boosted tree model (Spark ML, fixed seed) is trained on the first
and measured by ROC AUC on the second.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window, functions as F

from ledgerlake.functions.columns import norm_city
from ledgerlake.functions.time import epoch_micros, hours
from ledgerlake.operators.cases import transaction_labels
from ledgerlake.operators.series import BUCKET, HALO, carry_previous
from ledgerlake.schemas import DECLINE, DEPOSIT, PAYMENT, WITHDRAWAL

FEATURES = [
    "log_amt", "amt_missing", "declined", "is_payment", "is_withdrawal", "is_deposit", "is_atm", "is_pos",
    "is_online", "hour", "passport_expired", "contract_expired", "log_gap", "city_changed", "prev_declined",
    "amt_drop", "uses_last_hour",
]


@dataclass
class ScoredModel:
    model: PipelineModel
    holdout_auc: float | None
    holdout_rows: int
    scores: DataFrame


def features(loaded: DataFrame) -> DataFrame:
    """One feature row per loaded transaction."""
    base = loaded.select("trans_id", "card_num", "trans_date", "amt", "oper_type", "oper_result", "terminal_type",
                         "terminal_city", "passport_valid_to", "valid_to")
    # Weeks of a card stay together for both look-backs, so the transactions are moved once.
    rows = carry_previous(base.withColumn("_city", norm_city()), "card_num", "trans_date", "trans_id",
                          ["_city", "oper_result", "amt"], bucket_us=hours(7 * 24), halo_us=hours(1))
    w = Window.partitionBy("card_num", BUCKET).orderBy(epoch_micros("trans_date")).rangeBetween(-(hours(1) - 1), 0)
    rows = rows.withColumn("uses_last_hour", F.count(F.lit(1)).over(w)).where(~F.col(HALO))
    day = F.to_date("trans_date")
    gap_s = (epoch_micros("trans_date") - epoch_micros("prev_trans_date")) / 1e6
    amt = F.col("amt").cast("double")
    f = rows.select(
        "trans_id",
        F.log1p(F.greatest(F.coalesce(amt, F.lit(0.0)), F.lit(0.0))).alias("log_amt"),
        F.col("amt").isNull().cast("double").alias("amt_missing"),
        (F.col("oper_result") == DECLINE).cast("double").alias("declined"),
        (F.col("oper_type") == PAYMENT).cast("double").alias("is_payment"),
        (F.col("oper_type") == WITHDRAWAL).cast("double").alias("is_withdrawal"),
        (F.col("oper_type") == DEPOSIT).cast("double").alias("is_deposit"),
        (F.col("terminal_type") == "ATM").cast("double").alias("is_atm"),
        (F.col("terminal_type") == "POS").cast("double").alias("is_pos"),
        (F.col("terminal_type") == "ECM").cast("double").alias("is_online"),
        F.hour("trans_date").cast("double").alias("hour"),
        (F.col("passport_valid_to") <= day).cast("double").alias("passport_expired"),
        (F.col("valid_to") <= day).cast("double").alias("contract_expired"),
        F.log1p(F.coalesce(gap_s, F.lit(1e7))).alias("log_gap"),
        (F.col("prev__city").isNotNull() & (F.col("prev__city") != F.col("_city"))).cast("double").alias("city_changed"),
        (F.col("prev_oper_result") == DECLINE).cast("double").alias("prev_declined"),
        (F.col("prev_amt").cast("double") - amt).alias("amt_drop"),
        F.col("uses_last_hour").cast("double"))
    return f.na.fill(0.0)


def train_and_score(loaded: DataFrame, cases: DataFrame, seed: int = 17, train_share: float = 0.8) -> ScoredModel:
    feats = features(loaded).cache()
    labels = transaction_labels(cases).select(
        "trans_id", F.when(F.col("label") == "fraud", 1.0).when(F.col("label") == "legit", 0.0).alias("label"))
    # In order of their ids, so that the model doesn't depend on how the transactions were dealt.
    labelled = (feats.join(labels.where(F.col("label").isNotNull()), "trans_id")
                .repartition("trans_id").sortWithinPartitions("trans_id"))
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("trans_id")), F.lit(100))
    train = labelled.where(bucket < int(train_share * 100))
    hold = labelled.where(bucket >= int(train_share * 100))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=seed,
                      stepSize=0.1, subsamplingRate=0.8),
    ])
    model = pipe.fit(train)
    hold_rows = hold.count()
    auc = None
    if hold_rows and hold.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                            metricName="areaUnderROC").evaluate(model.transform(hold))
    scores = model.transform(feats).select("trans_id", vector_to_array("probability")[1].alias("score"))
    return ScoredModel(model=model, holdout_auc=auc, holdout_rows=hold_rows, scores=scores)


def save(result: ScoredModel, path: str) -> None:
    """Store the model, its hold-out AUC and the scores under ``path``."""
    spark = result.scores.sparkSession
    result.model.write().overwrite().save(f"{path}/model")
    spark.createDataFrame([(result.holdout_auc, result.holdout_rows)], "holdout_auc double, holdout_rows bigint") \
        .write.mode("overwrite").parquet(f"{path}/quality")
    result.scores.write.mode("overwrite").parquet(f"{path}/scores")
