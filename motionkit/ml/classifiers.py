"""Decision-tree and random-forest activity classifiers on Spark ML.

Training rows carry a double ``label`` (the activity, 0, 1 or 2) and the feature
columns. The label column is tagged as nominal with three values, so a model
always has three classes even when a class is missing from the data.

The forest classifies by majority vote of its trees, ties going to the lowest
class. Spark's own forest prediction averages the trees' class probabilities
instead; :func:`forest_mean_probability` offers that variant. Votes are counted
with each tree's own ``transform`` and array functions, all inside the JVM.

The Python object of a forest wraps every tree with all its parameters, which takes longer
than many a forest's fit and holds up other threads. So trees are used as the JVM holds them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionkit.config import DEFAULT_PARAMS, Params
from motionkit.schemas import FEATURE_COLUMNS

FOREST = "random_forest"
TREE = "decision_tree"
VECTOR = "features_vec"


def with_vector(df: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS, params: Params = DEFAULT_PARAMS,
                label: str | None = "label") -> DataFrame:
    """Assemble ``columns`` into the model vector and tag the label as a 3-class nominal."""
    out = VectorAssembler(inputCols=list(columns), outputCol=VECTOR, handleInvalid="error").transform(df)
    if label is not None and label in df.columns:
        meta = {"ml_attr": {"type": "nominal", "num_vals": params.num_classes, "name": label}}
        out = out.withColumn(label, F.col(label).cast("double").alias(label, metadata=meta))
    return out


def tree_estimator(params: Params = DEFAULT_PARAMS) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(
        featuresCol=VECTOR, labelCol="label", impurity=params.impurity, maxDepth=params.max_depth,
        maxBins=params.max_bins,
    )


def forest_estimator(params: Params = DEFAULT_PARAMS) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol=VECTOR, labelCol="label", impurity=params.impurity, maxDepth=params.max_depth,
        maxBins=params.max_bins, numTrees=params.num_trees, featureSubsetStrategy=params.subset_strategy,
        seed=params.forest_seed,
    )


def estimator(algorithm: str, params: Params = DEFAULT_PARAMS) -> RandomForestClassifier | DecisionTreeClassifier:
    return forest_estimator(params) if algorithm == FOREST else tree_estimator(params)


def fit(algorithm: str, train: DataFrame, params: Params = DEFAULT_PARAMS):
    """Fit one classifier on rows already passed through :func:`with_vector`."""
    return estimator(algorithm, params).fit(train)


def fit_unwrapped(algorithm: str, train: DataFrame, params: Params = DEFAULT_PARAMS):
    """A model as :func:`fit` makes it, but as the JVM holds it. It can be saved, and :func:`tree_votes` takes its trees."""
    return estimator(algorithm, params)._fit_java(train)


def fit_trees(algorithm: str, train: DataFrame, params: Params = DEFAULT_PARAMS) -> list:
    """The trees of a model as :func:`fit` makes it, for :func:`tree_votes`: for models that are used once and not saved."""
    model = fit_unwrapped(algorithm, train, params)
    return list(model.trees()) if algorithm == FOREST else [model]


def tree_predict(model: DecisionTreeClassificationModel, df: DataFrame, output: str = "prediction") -> DataFrame:
    """Class of every row by one tree, as bigint."""
    m = model.copy().setFeaturesCol(VECTOR).setPredictionCol("_tree_prediction")
    m = m.setRawPredictionCol("").setProbabilityCol("")
    out = m.transform(df)
    return out.withColumn(output, F.col("_tree_prediction").cast("long")).drop("_tree_prediction")


def _equals(k: int):
    return lambda b: b == k


def tree_votes(trees: Sequence, df: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Add ``votes`` (trees per class) and ``prediction`` (most votes, ties to the lowest class)."""
    spark = df.sparkSession
    unchanged = spark.sparkContext._jvm.org.apache.spark.ml.param.ParamMap()
    names = [f"_vote_{i}" for i in range(len(trees))]
    out = df._jdf
    for name, tree in zip(names, trees):
        m = tree.copy(unchanged).setFeaturesCol(VECTOR).setPredictionCol(name).setRawPredictionCol("").setProbabilityCol("")
        out = m.transform(out)
    ballots = F.array(*[F.col(n).cast("int") for n in names])
    votes = F.array(*[F.size(F.filter(ballots, _equals(k))) for k in range(params.num_classes)])
    voted = DataFrame(out, spark).withColumn("votes", votes).drop(*names)
    return voted.withColumn("prediction", vote_winner(F.col("votes")))


def forest_votes(model: RandomForestClassificationModel, df: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """:func:`tree_votes` of a forest's trees."""
    return tree_votes(list(model._java_obj.trees()), df, params)


def vote_winner(votes: F.Column) -> F.Column:
    """Index of the largest count; the first (lowest class) among equals."""
    return (F.array_position(votes, F.array_max(votes)) - 1).cast("long")


def forest_mean_probability(model: RandomForestClassificationModel, df: DataFrame) -> DataFrame:
    """Add ``probability`` (class shares averaged over trees) and its argmax ``prediction``."""
    m = model.copy().setFeaturesCol(VECTOR).setPredictionCol("_p").setRawPredictionCol("").setProbabilityCol("_prob")
    out = m.transform(df)
    probs = vector_to_array(F.col("_prob"))
    winner = F.array_position(probs, F.array_max(probs)) - 1
    return out.withColumn("probability", probs).withColumn("prediction", winner.cast("long")).drop("_p", "_prob")


def predict(algorithm: str, model, df: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """The class of every row: majority vote for a forest, the leaf class for a tree."""
    if algorithm == FOREST:
        return forest_votes(model, df, params)
    return tree_predict(model, df)


def describe(algorithm: str, model) -> dict:
    if algorithm == FOREST:
        return {"num_trees": len(model.trees), "max_depth": max(t.depth for t in model.trees),
                "num_classes": model.numClasses}
    return {"depth": model.depth, "num_nodes": model.numNodes, "num_classes": model.numClasses}


def error_rate(predicted: DataFrame) -> float:
    """Share of rows whose prediction differs from the label."""
    row = predicted.agg(F.avg((F.col("prediction") != F.col("label").cast("long")).cast("double"))).first()
    return float(row[0]) if row[0] is not None else 0.0


def load(algorithm: str, path: str):
    cls = RandomForestClassificationModel if algorithm == FOREST else DecisionTreeClassificationModel
    return cls.load(path)
