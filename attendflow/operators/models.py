"""MLlib classifiers as pipelines that carry their own feature preparation.

Each model is a ``PipelineModel``: vector assembly (and, for logistic
regression, division by the training standard deviation) is saved with the
classifier, so a reloaded model scores raw feature columns on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attendflow.schema import APPOINTMENTS, FEATURES, Preset

WEIGHT = "class_weight"
COPIES = "row_count"  # rows that a training row stands for
MAX_BINS = 32  # parts into which trees can cut a feature


def _assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")


def logistic_pipeline(preset: Preset = APPOINTMENTS, weight_col: str = WEIGHT) -> Pipeline:
    """Assembler, scaler (no centring) and L2-penalised logistic regression."""
    scaler = StandardScaler(inputCol="features", outputCol="scaled_features", withMean=False, withStd=True)
    params = dict(
        featuresCol="scaled_features",
        labelCol="label",
        maxIter=preset.lr_max_iter,
        regParam=preset.lr_reg_param,
        elasticNetParam=preset.lr_elastic_net,
        weightCol=weight_col,
    )
    return Pipeline(stages=[_assembler(preset.features), scaler, LogisticRegression(**params)])


def forest_pipeline(preset: Preset = APPOINTMENTS, weight_col: str = WEIGHT) -> Pipeline:
    """Assembler and random forest on unscaled features."""
    params = dict(
        featuresCol="features",
        labelCol="label",
        numTrees=preset.rf_num_trees,
        maxBins=MAX_BINS,
        maxDepth=preset.rf_max_depth,
        seed=preset.seed,
        weightCol=weight_col,
    )
    return Pipeline(stages=[_assembler(preset.features), RandomForestClassifier(**params)])


def boosted_pipeline(preset: Preset = APPOINTMENTS, weight_col: str = COPIES) -> Pipeline:
    """Assembler and gradient-boosted trees (logistic loss) on unscaled features."""
    params = dict(
        featuresCol="features",
        labelCol="label",
        maxIter=preset.gbt_max_iter,
        maxBins=MAX_BINS,
        maxDepth=preset.gbt_max_depth,
        stepSize=preset.gbt_step_size,
        seed=preset.seed,
        weightCol=weight_col,
    )
    return Pipeline(stages=[_assembler(preset.features), GBTClassifier(**params)])


def is_tree_pipeline(pipeline: Pipeline) -> bool:
    """Whether a pipeline is an assembler and a forest or boosted trees."""
    stages = pipeline.getStages()
    return len(stages) == 2 and isinstance(stages[0], VectorAssembler) and isinstance(stages[1], (GBTClassifier, RandomForestClassifier))


def with_inputs(pipeline: Pipeline, columns: Sequence[str]) -> Pipeline:
    """The same tree pipeline on other columns."""
    assembler, classifier = pipeline.getStages()
    return Pipeline(stages=[assembler.copy({assembler.inputCols: list(columns)}), classifier])


def input_columns(model: PipelineModel) -> list[str]:
    """The columns that a pipeline takes from its rows."""
    taken, made = [], set()
    for stage in model.stages:
        values = {p.name: stage.getOrDefault(p) for p in stage.params if stage.isDefined(p)}
        taken += [*values.get("inputCols", []), *(values[p] for p in ("inputCol", "featuresCol") if p in values)]
        made |= {*values.get("outputCols", []), values.get("outputCol")}
    return [c for c in dict.fromkeys(taken) if c not in made]


def score_each(loaded: dict[str, PipelineModel], rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Per model and row: ``model`` name, ``keep`` columns, predicted class and both score arrays.

    A score depends on the features alone and takes far longer to compute than
    to look up. So every combination of features is scored once, however many
    rows have it, and the rows are joined to the scores.
    """
    inputs = list(dict.fromkeys(c for model in loaded.values() for c in input_columns(model)))
    # Few bytes, but much work: dealt out to all cores.
    scored = rows.select(*inputs).distinct().repartition(rows.sparkSession.sparkContext.defaultParallelism)
    scores = []
    for number, (name, model) in enumerate(loaded.items()):
        score = F.struct(
            F.lit(name).alias("model"),
            "prediction",
            vector_to_array("probability").alias("probability"),
            vector_to_array("rawPrediction").alias("raw_prediction"),
        )
        scored = model.transform(scored).select(*inputs, *scores, score.alias(f"_score{number}"))
        scores.append(f"_score{number}")
    found = rows.select(*dict.fromkeys([*keep, *inputs])).join(scored.select(*inputs, F.array(*scores).alias("_scores")), inputs)
    return found.select(*keep, F.inline_outer("_scores")).select("model", *keep, "prediction", "probability", "raw_prediction")


def score(model: PipelineModel, rows: DataFrame, name: str, keep: Sequence[str]) -> DataFrame:
    """``score_each`` for one model."""
    return score_each({name: model}, rows, keep)


def miss_probability(scored: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``model``, ``keep``, ``p_miss`` (second probability) and ``prediction``."""
    return scored.select("model", *keep, F.col("probability")[1].alias("p_miss"), "prediction")


def feature_importances(
    spark: SparkSession, model: PipelineModel, name: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Importance and rank of each feature of a tree model.

    Rank 1 is the most important; ties keep feature order. The ten values come
    from the fitted model, not from data.
    """
    values = [float(v) for v in model.stages[-1].featureImportances.toArray().tolist()]
    order = sorted(range(len(values)), key=lambda i: (-values[i], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    rows = [(name, f, values[i], rank[i]) for i, f in enumerate(features)]
    return spark.createDataFrame(rows, "model string, feature string, importance double, rank int")


def logistic_terms(spark: SparkSession, model: PipelineModel, features: Sequence[str] = FEATURES) -> DataFrame:
    """Intercept (position 0) and one coefficient per scaled feature."""
    lr = model.stages[-1]
    coefficients = lr.coefficients.toArray().tolist()
    rows = [("intercept", 0, float(lr.intercept))] + [
        (f, i + 1, float(c)) for i, (f, c) in enumerate(zip(features, coefficients))
    ]
    return spark.createDataFrame(rows, "term string, position int, coefficient double")
