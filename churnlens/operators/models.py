"""Churn models on MLlib: category codes, the feature matrix, median
imputation, the decision tree and the gradient-boosted trees, importances and
the saved scoring pipeline.

Category codes are plain numbers (0..k-1 in code point order of the text,
missing values coded as the text 'nan'); the code columns carry no nominal
metadata, so the trees split them as ordered numbers. The codes are a table
that is joined to the rows, so a column may have any number of values. A saved
:class:`ChurnModel` holds that table beside the fitted imputer, assembler and
classifier, so scoring new data needs nothing else; unseen category values get
the extra code k.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import config as C
from ..functions import expressions as X
from . import boosting, ranking, sampling
from .features import CHURN_FEATURES_SQL as _F

MISSING_TEXT = "nan"
FEATURE_MATRIX_COLUMNS = ["customer_id", *C.FEATURES, "churned"]


def label_codes(features: DataFrame, columns=C.CATEGORICAL_FEATURES) -> DataFrame:
    """``column_name, value, code``: distinct values in code point order, from 0."""
    cells = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c), F.lit(MISSING_TEXT)).alias("value")) for c in columns]
    )
    vocabulary = features.select(F.inline(cells)).distinct()
    ranked = ranking.with_positions(vocabulary, ["value"], ["column_name"], position="_rank")
    return ranked.select("column_name", "value", (F.col("_rank") - 1).cast("int").alias("code"))


def with_codes(rows: DataFrame, codes: DataFrame, columns=C.CATEGORICAL_FEATURES) -> DataFrame:
    """``rows`` with the ``<column>_enc`` codes; a value without a code gets the number of
    the column's codes. Spark chooses each join from the measured size of the code table."""
    unseen = {r["column_name"]: r["count"] for r in codes.groupBy("column_name").count().collect()}
    out = rows
    for c in columns:
        table = codes.where(F.col("column_name") == c).select(F.col("value").alias("__value"), F.col("code").alias("__code"))
        out = out.join(table, F.coalesce(out[c], F.lit(MISSING_TEXT)) == table["__value"], "left")
        code = F.coalesce("__code", F.lit(unseen.get(c, 0))).cast("int")
        out = out.withColumn(f"{c}_enc", code).drop("__value", "__code")
    return out


def feature_matrix(features: DataFrame, codes: DataFrame) -> DataFrame:
    """The 14 features (nulls kept) and the label per current customer."""
    return with_codes(features, codes).select(*FEATURE_MATRIX_COLUMNS)


@dataclass
class ChurnModel:
    """A fitted pipeline and the category codes it learned with."""

    codes: DataFrame
    pipeline: PipelineModel

    def transform(self, rows: DataFrame) -> DataFrame:
        return self.pipeline.transform(with_codes(rows, self.codes))

    def save(self, folder: str) -> None:
        """Write both parts to a new folder."""
        self.codes.write.parquet(f"{folder}/codes")
        self.pipeline.save(f"{folder}/pipeline")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ChurnModel:
        return cls(spark.read.parquet(f"{folder}/codes"), PipelineModel.load(f"{folder}/pipeline"))


def fit_imputer(matrix: DataFrame, rank_error: float = 0.001):
    """Median imputer for the features that can be missing."""
    imputer = Imputer(
        strategy="median",
        inputCols=list(C.IMPUTED_FEATURES),
        outputCols=[f"__{c}_filled" for c in C.IMPUTED_FEATURES],
        relativeError=rank_error,
    )
    return imputer.fit(matrix)


def imputation_report(matrix: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Per imputed column: exact null count and the approximate median."""
    columns = C.IMPUTED_FEATURES
    row = matrix.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"nulls_{c}") for c in columns],
        *[F.percentile_approx(F.col(c).cast("double"), 0.5, int(1 / rank_error)).alias(f"median_{c}") for c in columns],
    )
    cells = ", ".join(f"'{c}', nulls_{c}, median_{c}" for c in columns)
    return row.selectExpr(f"stack({len(columns)}, {cells}) AS (column_name, nulls, median_value)")


def assembler() -> VectorAssembler:
    inputs = [f"__{c}_filled" if c in C.IMPUTED_FEATURES else c for c in C.FEATURES]
    return VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep")


def tree_learner(cfg: C.RetentionConfig, weight_col: str | None) -> DecisionTreeClassifier:
    t = cfg.tree
    kwargs = dict(
        featuresCol="features",
        labelCol="churned",
        maxDepth=t.max_depth,
        minInstancesPerNode=t.min_rows_per_leaf,
        maxBins=t.max_bins,
        impurity="gini",
        seed=cfg.seed,
    )
    if weight_col:
        kwargs["weightCol"] = weight_col
    return DecisionTreeClassifier(**kwargs)


def boosted_learner(cfg: C.RetentionConfig, weight_col: str | None) -> GBTClassifier:
    """The settings of the boosted trees; :func:`boosting.fit` learns with them."""
    b = cfg.boosting
    kwargs = dict(
        featuresCol="features",
        labelCol="churned",
        maxIter=b.rounds,
        maxDepth=b.max_depth,
        stepSize=b.learning_rate,
        subsamplingRate=b.row_sample,
        featureSubsetStrategy=str(b.feature_sample),
        maxBins=b.max_bins,
        lossType="logistic",
        seed=cfg.seed,
    )
    if weight_col:
        kwargs["weightCol"] = weight_col
    return GBTClassifier(**kwargs)


def fit_models(
    train_features: DataFrame,
    all_features: DataFrame,
    codes: DataFrame,
    weights: dict[str, dict[int, float]],
    cfg: C.RetentionConfig = C.DEFAULT,
) -> dict[str, ChurnModel]:
    """Fit the models named in ``weights``.

    The rows are encoded, imputed and kept once for all learners. The imputer's
    medians come from all current customers (no label is involved); the learners
    see only ``train_features``, in an order that does not depend on the input's.
    """
    stages = [fit_imputer(all_features), assembler()]
    prepared = PipelineModel(stages=stages).transform(with_codes(train_features, codes))
    for name, by_label in weights.items():
        prepared = prepared.withColumn(f"__weight_{name}", sampling.weight_column("churned", by_label))
    prepared = prepared.select("customer_id", "features", "churned", *[f"__weight_{name}" for name in weights])
    prepared = sampling.in_training_order(prepared).persist()
    try:
        learned = {}
        for name in weights:
            weight = f"__weight_{name}"
            if name == C.MODEL_BOOSTED:
                learned[name] = boosting.fit(boosted_learner(cfg, weight), prepared)
            else:
                learned[name] = tree_learner(cfg, weight).fit(prepared)
        return {name: ChurnModel(codes, PipelineModel(stages=[*stages, model])) for name, model in learned.items()}
    finally:
        prepared.unpersist()


def with_probability(model: ChurnModel, rows: DataFrame, digits: int | None = None) -> DataFrame:
    """``rows`` with the model's ``churn_probability``, rounded if ``digits`` is given."""
    p = vector_to_array("probability").getItem(1)
    if digits is not None:
        p = X.round_binary(p, digits)
    return model.transform(rows).select(*rows.columns, p.alias("churn_probability"))


def feature_importance(model: ChurnModel) -> list[tuple[str, float]]:
    """The classifier's impurity-based importances, paired with feature names."""
    learner = model.pipeline.stages[-1]
    values = learner.featureImportances.toArray().tolist()
    return list(zip(C.FEATURES, [float(v) for v in values]))


def ranked_importance(spark, pairs: list[tuple[str, float]]) -> DataFrame:
    """Importances ranked 1..14, largest first (a 14-row table)."""
    df = spark.createDataFrame(pairs, "feature string, importance double")
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.desc("importance"), F.asc("feature")))
    return df.withColumn("rank", rank.cast("int")).orderBy("rank")


# Reference SQL (DuckDB) over the input tables, used by the tests.

LABEL_ENCODING_SQL = f"""
WITH f AS ({_F}), v AS (
  SELECT DISTINCT 'gender' AS column_name, coalesce(gender, 'nan') AS value FROM f
  UNION SELECT DISTINCT 'region', coalesce(region, 'nan') FROM f
  UNION SELECT DISTINCT 'acquisition_channel', coalesce(acquisition_channel, 'nan') FROM f
)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
FROM v
"""

FEATURE_MATRIX_SQL = f"""
WITH f AS ({_F}), c AS ({LABEL_ENCODING_SQL})
SELECT f.customer_id, f.age, f.tenure_days, f.frequency, f.monetary, f.avg_order_value, f.F_score, f.M_score,
       f.support_tickets_last_90d, f.app_logins_last_30d, f.email_open_rate, f.avg_support_csat,
       g.code AS gender_enc, r.code AS region_enc, a.code AS acquisition_channel_enc, f.churned
FROM f
LEFT JOIN c g ON g.column_name = 'gender' AND g.value = coalesce(f.gender, 'nan')
LEFT JOIN c r ON r.column_name = 'region' AND r.value = coalesce(f.region, 'nan')
LEFT JOIN c a ON a.column_name = 'acquisition_channel' AND a.value = coalesce(f.acquisition_channel, 'nan')
"""
