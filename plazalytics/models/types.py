"""Predicting the operation type of pages whose title does not state it.

Pages whose title states a type are the training set. The features come
from the attribute sheet and the tariff: the operator's name (public
collection agencies versus concession companies), the concession period and
fee rule texts as hashed word counts, and the log design capacity and log
first single-journey fee. A multinomial logistic regression (Spark ML) is
fitted on them and applied to the readable pages without a stated type.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plazalytics.functions import text
from plazalytics.operators.pages import tables_were_read
from plazalytics.sources.tables import shared_dir

#: Texts in parentheses that tell plazas of one name apart instead of stating a type.
NO_TYPE = r"(?i)^(?:\P{L}*|north|south|east|west|(?:old|new) (?:road|alignment))$"


def page_features(parsed: DataFrame) -> DataFrame:
    """Readable pages with a title: page_id, plaza_id, title, normalized_type (label or null) and features.

    A title such as ``Calbury (2)`` or ``Calbury (South)`` numbers or places the plaza
    and states no type, so its type counts as missing.
    """
    readable = parsed.where(tables_were_read())
    sheet = F.map_from_entries(
        F.transform(
            F.filter("sheet", lambda e: e["label"].isNotNull()),
            lambda e: F.struct(e["label"], e["value"]),
        )
    )
    first_fee = F.get(F.col("fees"), 0)
    staged = readable.select(
        "page_id",
        "plaza_id",
        "title",
        F.when(~F.col("operation_type").rlike(NO_TYPE), F.col("normalized_type")).alias("normalized_type"),
        "reason",
        F.when(
            F.size(F.array_distinct(F.transform("sheet", lambda e: e["label"]))) == F.size("sheet"), sheet
        ).alias("_sheet"),
        first_fee.alias("_fee"),
    )

    def label(name: str):
        return F.try_element_at(F.col("_sheet"), F.lit(name))

    words = F.concat_ws(
        " ",
        label("Name of Concessionaire / OMT Contractor"),
        label("Concessions Period"),
        label("Fee Rule"),
    )
    fee = F.try_element_at(F.col("_fee.cells"), F.lit("Single Journey")).try_cast("double")
    return staged.select(
        "page_id",
        "plaza_id",
        "title",
        "normalized_type",
        "reason",
        F.lower(words).alias("words"),
        F.log1p(text.lenient_int(label("Design Capacity (PCU)")).cast("double")).alias("log_capacity"),
        F.coalesce(F.log1p(fee), F.lit(0.0)).alias("log_fee"),
    )


def type_pipeline(num_features: int = 1 << 10, reg_param: float = 0.01) -> Pipeline:
    """Feature stages and the classifier; the label column is indexed separately."""
    tokens = RegexTokenizer(inputCol="words", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+")
    counts = HashingTF(inputCol="tokens", outputCol="word_counts", numFeatures=num_features)
    assemble = VectorAssembler(inputCols=["word_counts", "log_capacity", "log_fee"], outputCol="features")
    classify = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=50)
    return Pipeline(stages=[tokens, counts, assemble, classify])


def labelled(features: DataFrame) -> DataFrame:
    """Pages whose title states the type (accepted pages)."""
    return features.where(F.col("normalized_type").isNotNull() & F.col("reason").isNull())


def fit_type_model(train: DataFrame) -> tuple[StringIndexerModel, PipelineModel]:
    """Fit the label index and the classifier on labelled feature rows."""
    indexer = StringIndexer(inputCol="normalized_type", outputCol="label").fit(train)
    return indexer, type_pipeline().fit(indexer.transform(train))


def predict(indexer: StringIndexerModel, model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Feature rows with ``predicted_type`` and ``confidence`` added."""
    scored = model.transform(rows)
    named = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=indexer.labels).transform(scored)
    return named.withColumn("confidence", F.array_max(vector_to_array(F.col("probability"))))


def predict_operation_types(parsed: DataFrame) -> DataFrame:
    """Pages with a readable sheet whose title lacks a type, with the predicted normalised type.

    Columns: page_id, plaza_id, title, predicted_type, confidence (the
    predicted class probability).
    """
    shared_dir(parsed.sparkSession)
    # Materialised once: training and scoring both read it.
    features = page_features(parsed).checkpoint(eager=True)
    indexer, model = fit_type_model(labelled(features))
    todo = features.where(F.col("normalized_type").isNull())
    return predict(indexer, model, todo).select("page_id", "plaza_id", "title", "predicted_type", "confidence")
