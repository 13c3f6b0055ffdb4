"""A learned column-type classifier with held-out scoring.

The model learns, from labelled extract files, how the rule cascade's
prediction maps to true types: for each key (the rules' predicted type and
the runner-up type of the file's histogram) it counts the true types of the
training files, adds a pseudo-count ``prior`` to the rules' own answer, and
predicts the best-supported type.  Keys never seen in training back off to
the predicted type alone, then to the rules' answer.  Training and
prediction are grouped aggregates and joins on small tables, so the model
trains on any number of files in a few Spark jobs.

Every labelled file is predicted by a model trained on the other folds
(files are assigned to folds by a hash of their name); unlabelled files by
the model trained on all labelled files.  The trained tables are saved as
Parquet, and the held-out accuracy per label is reported beside them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellsmith.operators import semantic as S
from cellsmith.plans.semantic import truth, typed_extract_values
from cellsmith.session import checkpoint_root, scratch_path

FOLDS = 5
PRIOR = 2.0


def file_keys(typed: DataFrame) -> DataFrame:
    """Per extract file (from its typed weighted values): the rules'
    predicted type and the runner-up type."""
    hist = S.histograms(typed)
    pred = S.predictions(hist).select("file_name", "prediction_type")
    w = Window.partitionBy("file_name").orderBy(F.desc("n"), F.asc("semantic_type"))
    ranked = (hist.join(pred, "file_name")
              .where(F.col("semantic_type") != F.col("prediction_type"))
              .withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
              .select("file_name", F.col("semantic_type").alias("runner_up")))
    return (pred.join(ranked, "file_name", "left")
            .select("file_name", F.col("prediction_type").alias("rule_type"),
                    F.coalesce("runner_up", F.lit("")).alias("runner_up")))


def train(examples: DataFrame, prior: float = PRIOR) -> dict[str, DataFrame]:
    """Count tables of the model from ``file_name, rule_type, runner_up, true_type``."""
    fine = examples.groupBy("rule_type", "runner_up", "true_type").agg(F.count(F.lit(1)).alias("c"))
    coarse = examples.groupBy("rule_type", "true_type").agg(F.count(F.lit(1)).alias("c"))
    return {"fine": fine, "coarse": coarse}


def _best(table: DataFrame, keys: list[str], prior: float) -> DataFrame:
    """Best true type per key with the rules' answer given ``prior`` extra votes."""
    seen = table.select(*keys).distinct()
    with_prior = table.unionByName(
        seen.select(*keys, F.col("rule_type").alias("true_type"), F.lit(0).cast("long").alias("c")))
    scored = (with_prior.groupBy(*keys, "true_type").agg(F.sum("c").alias("c"))
              .withColumn("score", F.col("c") + F.when(F.col("true_type") == F.col("rule_type"),
                                                       F.lit(prior)).otherwise(0.0)))
    w = Window.partitionBy(*keys)
    ranked = scored.withColumn("_total", F.sum("score").over(w)).withColumn(
        "_r", F.row_number().over(w.orderBy(F.desc("score"), F.asc("true_type"))))
    return ranked.where(F.col("_r") == 1).select(
        *keys, F.col("true_type").alias("pick"), (F.col("score") / F.col("_total")).alias("conf"))


def predict(model: dict[str, DataFrame], rows: DataFrame, prior: float = PRIOR) -> DataFrame:
    """``file_name, predicted_type, confidence`` for ``rows`` of file keys."""
    fine = _best(model["fine"], ["rule_type", "runner_up"], prior)
    coarse = _best(model["coarse"], ["rule_type"], prior).select(
        "rule_type", F.col("pick").alias("pick2"), F.col("conf").alias("conf2"))
    j = rows.join(fine, ["rule_type", "runner_up"], "left").join(coarse, "rule_type", "left")
    return j.select("file_name",
                    F.coalesce("pick", "pick2", "rule_type").alias("predicted_type"),
                    F.coalesce("conf", "conf2", F.lit(prior / (prior + 1.0))).cast("double")
                    .alias("confidence"))


def learned_predictions(spark: SparkSession, keys: DataFrame, labelled: DataFrame,
                        model_dir: str | None = None, folds: int = FOLDS) -> tuple[DataFrame, DataFrame]:
    """Held-out predictions for labelled files, full-model predictions for
    the others, and per-label held-out accuracy."""
    checkpoint_root(spark)
    # One row per file: written once so the folds do not repeat the typing.
    data = (keys.join(labelled, "file_name", "left")
            .withColumn("fold", F.pmod(F.xxhash64("file_name"), F.lit(folds)).cast("int"))
            .checkpoint())
    known = data.where(F.col("true_type").isNotNull())
    parts = [predict(train(known.where(F.col("fold") != k)), known.where(F.col("fold") == k))
             for k in range(folds)]
    full = train(known)
    if model_dir:
        for name, table in full.items():
            table.write.mode("overwrite").parquet(f"{model_dir}/{name}")
    parts.append(predict(full, data.where(F.col("true_type").isNull())))
    preds = parts[0]
    for p in parts[1:]:
        preds = preds.unionByName(p)
    heldout = (preds.join(labelled, "file_name")
               .groupBy(F.col("true_type").alias("semantic_type"))
               .agg(F.count(F.lit(1)).cast("long").alias("n_files"),
                    F.count_if(F.col("predicted_type") == F.col("true_type")).cast("long")
                    .alias("n_correct"))
               .withColumn("accuracy", F.col("n_correct") / F.col("n_files")))
    return preds, heldout


def learned_semantic_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Learned type and confidence for every extract file.  The trained model
    and the per-label held-out accuracy are written under a scratch folder."""
    out = scratch_path(spark, "classifier")
    keys = file_keys(typed_extract_values(spark, folder))
    labelled = (truth(spark, folder).where(F.col("is_known")).select("file_name", "true_type"))
    preds, heldout = learned_predictions(spark, keys, labelled, f"{out}/model")
    heldout.write.mode("overwrite").parquet(f"{out}/heldout_accuracy")
    return preds.select("file_name", "predicted_type", "confidence")
