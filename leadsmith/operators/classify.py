"""Predict a lead's business type from its name, website and address.

Leads collected in batch mode carry the business type of their job; leads
collected otherwise do not. A multinomial naive Bayes model over hashed word
and character-trigram counts is trained on the labelled leads with Spark ML
(one distributed pass to count) and applied to the unlabelled ones.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURE_BITS = 16


def _text(df: DataFrame) -> DataFrame:
    # The website host carries the name without spaces; split it on dots and digits.
    site = F.regexp_replace(F.lower(F.col("website")), r"^https?://(www\.)?", "")
    text = F.concat_ws(" ", F.lower("business_name"), site, F.lower("address"))
    return df.withColumn("_text", text)


def _pipeline(smoothing: float = 0.5) -> Pipeline:
    words = RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"[^\p{L}]+", minTokenLength=2)
    chars = RegexTokenizer(inputCol="_text", outputCol="_chars", pattern="", gaps=True, toLowercase=True)
    tri = NGram(n=3, inputCol="_chars", outputCol="_tri")
    tf_w = HashingTF(inputCol="_words", outputCol="_fw", numFeatures=1 << FEATURE_BITS)
    tf_c = HashingTF(inputCol="_tri", outputCol="_fc", numFeatures=1 << FEATURE_BITS)
    both = VectorAssembler(inputCols=["_fw", "_fc"], outputCol="_features")
    label = StringIndexer(inputCol="business_type", outputCol="_label", handleInvalid="keep")
    nb = NaiveBayes(featuresCol="_features", labelCol="_label", smoothing=smoothing, modelType="multinomial")
    return Pipeline(stages=[words, chars, tri, tf_w, tf_c, both, label, nb])


def train_type_model(labelled: DataFrame) -> PipelineModel:
    return _pipeline().fit(_text(labelled.filter(F.col("business_type") != "")))


def predict_types(model: PipelineModel, leads: DataFrame) -> DataFrame:
    """seq, business_name, predicted_type and the model's probability for it."""
    labels = model.stages[-2].labels
    scored = model.transform(_text(leads).withColumn("business_type", F.lit("")))
    back = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=labels)
    out = back.transform(scored)
    prob = F.array_max(vector_to_array(F.col("probability")))
    return out.select("seq", "business_name", "predicted_type", prob.alias("confidence"))


def classify_missing_types(leads: DataFrame) -> DataFrame:
    """Train on leads with a business type; predict one for every lead without.

    If no lead has one, there is nothing to learn from and all predictions are null.
    """
    unknown = leads.filter(F.col("business_type") == "")
    if leads.filter(F.col("business_type") != "").isEmpty():
        nothing = F.lit(None).cast("string").alias("predicted_type"), F.lit(None).cast("double").alias("confidence")
        return unknown.select("seq", "business_name", *nothing)
    return predict_types(train_type_model(leads), unknown)


def held_out_accuracy(leads: DataFrame, fraction: float = 0.2, seed: int = 7) -> float:
    """Accuracy on a random held-out share of the labelled leads."""
    labelled = leads.filter(F.col("business_type") != "")
    test_ids = labelled.select("seq").sample(False, fraction, seed)
    train = labelled.join(test_ids, "seq", "left_anti")
    test = labelled.join(test_ids, "seq", "left_semi")
    model = train_type_model(train)
    pred = predict_types(model, test.drop("business_type")).join(test.select("seq", "business_type"), "seq")
    row = pred.agg(F.avg((F.col("predicted_type") == F.col("business_type")).cast("double")).alias("acc")).first()
    return float(row["acc"] or 0.0)
