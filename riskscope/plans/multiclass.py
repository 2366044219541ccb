"""One-versus-rest AUC of a multi-class classifier.

The classifier predicts an application's product type from its numeric
inputs: a multinomial MLlib logistic regression fitted on the training split
(missing inputs imputed by training means) and scored on validation.  Each
class's AUC is computed from the class probability against the 0/1 class
indicator with the distributed AUC operator (ties count half); macro and
support-weighted means follow.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import auc_by_group
from ..sources.tables import APPLICATION_NUMERIC, read_table


def one_vs_rest_auc(scored: DataFrame, label_col: str, prob_col: str, classes: list[str]) -> DataFrame:
    """AUC per class from an array of class probabilities (in ``classes``
    order), then 'macro' and 'weighted' (by class support) rows.  A class
    never predicted in training simply has probability 0 everywhere."""
    long = scored.select(F.posexplode(F.col(prob_col)).alias("k", "p"), F.col(label_col).alias("label"))
    names = F.array(*[F.lit(c) for c in classes])
    long = long.select(F.element_at(names, F.col("k") + 1).alias("class"), "p",
                       (F.element_at(names, F.col("k") + 1) == F.col("label")).cast("int").alias("y"))
    per = auc_by_group(long, ["class"], "p", "y").select(
        "class", F.col("events").alias("support"), "auc")
    summary = per.agg(
        F.avg("auc").alias("macro"),
        (F.sum(F.col("auc") * F.col("support")) / F.sum(F.when(F.col("auc").isNotNull(), F.col("support")))
         ).alias("weighted"),
        F.sum("support").alias("n"))
    tail = summary.select(F.inline(F.array(
        F.struct(F.lit("macro").alias("class"), F.col("n").alias("support"), F.col("macro").alias("auc")),
        F.struct(F.lit("weighted").alias("class"), F.col("n").alias("support"), F.col("weighted").alias("auc")))))
    return per.unionByName(tail)


def multiclass_auc(spark: SparkSession, data_dir: str, target: str = "product_type") -> DataFrame:
    apps = read_table(spark, data_dir, "loan_applications").where(F.col(target).isNotNull())
    train = apps.where(F.col("dataframe") == "train")
    valid = apps.where(F.col("dataframe") == "validation")
    imputed = [f"{c}__imp" for c in APPLICATION_NUMERIC]
    pipe = Pipeline(stages=[
        StringIndexer(inputCol=target, outputCol="label", handleInvalid="keep", stringOrderType="alphabetAsc"),
        Imputer(inputCols=APPLICATION_NUMERIC, outputCols=imputed, strategy="mean"),
        VectorAssembler(inputCols=imputed, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                           regParam=1e-3, standardization=True, maxIter=100)])
    model = pipe.fit(train)
    classes = list(model.stages[0].labels)
    scored = model.transform(valid).select(
        F.col(target), F.slice(vector_to_array("probability"), 1, len(classes)).alias("probs"))
    return one_vs_rest_auc(scored, target, "probs", classes)
