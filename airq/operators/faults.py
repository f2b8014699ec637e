"""PM-sensor fault flagging for live readings, learned from legacy status bits.

Legacy exports carry a device status whose PM-error bit marks readings taken
while the particle sensor reported a fault; live payloads carry no status. A
logistic regression on the particle channels (log-scaled, with ratios between
size bins and missing-value indicators) is trained on legacy readings labelled
by that bit, weighted so both classes count equally, and then scores live
Level 0 readings. Training and scoring are Spark ML jobs over the whole tables.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airq import schema as S
from airq.functions.status import pm_error

FEATURE_CHANNELS = S.MASS + S.COUNT + S.SIZE + S.MET
DEFAULT_THRESHOLD = 0.5
HOLDOUT_FRACTION = 0.2


def _log(c: str) -> Column:
    return F.log1p(F.greatest(F.coalesce(F.col(c), F.lit(0.0)), F.lit(0.0)))


def _ratio(a: str, b: str) -> Column:
    return F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0))


def fault_features(df: DataFrame) -> DataFrame:
    """Numeric feature columns ``f_*`` built from the particle and met channels."""
    feats = {f"f_log_{c}": _log(c) for c in FEATURE_CHANNELS}
    feats.update({f"f_na_{c}": F.col(c).isNull().cast("double") for c in FEATURE_CHANNELS})
    feats.update({
        "f_r_pm1_pm25": _ratio("pm1_0", "pm2_5"),
        "f_r_pm25_pm10": _ratio("pm2_5", "pm10"),
        "f_r_nc05_nc10": _ratio("nc0_5", "nc10"),
        "f_r_mass_count": _ratio("pm2_5", "nc2_5"),
    })
    return df.withColumns(feats)


def feature_names() -> list[str]:
    """Names of the feature columns :func:`fault_features` adds, in model order."""
    return ([f"f_log_{c}" for c in FEATURE_CHANNELS] + [f"f_na_{c}" for c in FEATURE_CHANNELS]
            + ["f_r_pm1_pm25", "f_r_pm25_pm10", "f_r_nc05_nc10", "f_r_mass_count"])


def labelled_legacy(legacy: DataFrame) -> DataFrame:
    """Legacy readings with ``label`` = PM-error bit and a per-class weight."""
    df = fault_features(legacy).withColumn("label", pm_error("status").cast("double"))
    rates = df.agg(F.avg("label").alias("p")).first()
    p = float(rates["p"] or 0.0)
    w_pos = 0.5 / p if p > 0 else 1.0
    w_neg = 0.5 / (1.0 - p) if p < 1 else 1.0
    return df.withColumn("weight", F.when(F.col("label") > 0, F.lit(w_pos)).otherwise(F.lit(w_neg)))


def split_by_file(df: DataFrame, holdout: float = HOLDOUT_FRACTION, seed: int = 7):
    """Train/holdout split by whole files, so neighbouring readings do not leak."""
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("file_name")), F.lit(1000)) / F.lit(1000.0)
    return df.where(u >= F.lit(holdout)), df.where(u < F.lit(holdout))


def train_fault_model(labelled: DataFrame) -> PipelineModel:
    """Fit the scaled, class-weighted logistic regression on labelled readings."""
    assembler = VectorAssembler(inputCols=feature_names(), outputCol="raw_features",
                                handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                            maxIter=100, regParam=0.001)
    return Pipeline(stages=[assembler, scaler, lr]).fit(labelled)


def _p_fault(pred: DataFrame) -> Column:
    from pyspark.ml.functions import vector_to_array
    return vector_to_array(pred["probability"])[1]


def score_live(model: PipelineModel, l0: DataFrame,
               threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Live readings with the modelled fault probability and the flag."""
    pred = model.transform(fault_features(l0))
    p = _p_fault(pred)
    return pred.select("source_file", "source_pos", "serial", "ts", "pm2_5",
                       p.alias("p_fault"), (p >= F.lit(threshold)).alias("pm_fault"))


def holdout_metrics(model: PipelineModel, holdout: DataFrame) -> dict[str, float]:
    """Area under ROC, accuracy and balanced accuracy on held-out files."""
    pred = model.transform(holdout)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(pred)
    row = pred.agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc"),
        F.avg(F.when(F.col("label") > 0, (F.col("prediction") > 0).cast("double"))).alias("tpr"),
        F.avg(F.when(F.col("label") == 0, (F.col("prediction") == 0).cast("double"))).alias("tnr"),
        F.count(F.lit(1)).alias("n")).first()
    tpr, tnr = row["tpr"], row["tnr"]
    bal = None if tpr is None or tnr is None else (tpr + tnr) / 2
    return {"auc": auc, "accuracy": row["acc"], "balanced_accuracy": bal, "n": row["n"]}


def pm_fault_flags(legacy: DataFrame, l0: DataFrame,
                   threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Train on all legacy readings and flag every timed live reading."""
    model = train_fault_model(labelled_legacy(legacy))
    return score_live(model, l0.where(F.col("ts").isNotNull()), threshold)
