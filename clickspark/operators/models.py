"""Click models on MLlib: unpenalised logistic regression, regression forests and
classification trees, with their summaries.

Fitting is distributed by MLlib: executors aggregate statistics over their
partitions and the Spark driver only solves the small systems or picks the
splits. Factor levels come from the training rows (ascending numeric order)
and travel with the fitted pipeline, so scoring sees the same encoding.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickspark.functions.numeric import unit_hash
from clickspark.operators.growing import (Feature, Forest, Plan, Tree, count_unseen, find_bins, grow, pack, unseen_errors,
                                          variance)
from clickspark.operators.trees import LeafCounts, Node, cut_back, grown_nodes

FOREST_TREES = 50
FOREST_DEPTH = 12
FOREST_MIN_ROWS = 5
FOREST_SUBSAMPLE = 0.632


# ---------------------------------------------------------------- logistic

def _two_sided_normal_p(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2.0))


def fit_logistic(train: DataFrame, features: Sequence[str], label: str = "is_click",
                 factors: dict[str, tuple[str, list]] | None = None, max_iter: int = 50):
    """Unpenalised binomial GLM (logit link) by iteratively reweighted least squares.

    ``factors`` maps a level-index column to (term name, ordered levels). The
    lowest level is the baseline and gets no dummy; a level unseen in training
    scores as the baseline. Returns the fitted pipeline and the term names in
    coefficient order.
    """
    factors = factors or {}
    inputs, names = [], []
    for col, (term, levels) in factors.items():
        inputs.append(f"__{col}_dummies")
        names += [f"{term}={levels[k]}" for k in range(1, len(levels))]
    numeric = [f for f in features if f not in factors]
    inputs += numeric
    names += numeric
    encoders = [OneHotEncoder(inputCols=[f"__{c}_shift" for c in factors],
                              outputCols=[f"__{c}_dummies" for c in factors], dropLast=True)
                ] if factors else []
    assembler = VectorAssembler(inputCols=inputs, outputCol="__features")
    glm = GeneralizedLinearRegression(family="binomial", link="logit", featuresCol="__features",
                                      labelCol=label, maxIter=max_iter, tol=1e-10, regParam=0.0,
                                      predictionCol="score")
    prepared = shift_baseline(train, factors).withColumn(label, F.col(label).cast("double"))
    design = Pipeline(stages=[*encoders, assembler]).fit(prepared)
    # Every iteration reads the rows again, so they are kept as the vectors that it needs.
    vectors = design.transform(prepared).select(label, "__features").persist()
    model = PipelineModel([*design.stages, glm.fit(vectors)])
    vectors.unpersist()
    return model, names


def shift_baseline(df: DataFrame, factors: dict[str, tuple[str, list]]) -> DataFrame:
    """Move each factor's baseline (index 0, and unseen indexes) to the last slot,
    which the dummy encoder drops."""
    for col, (_, levels) in factors.items():
        n = len(levels)
        df = df.withColumn(f"__{col}_shift",
                           F.when((F.col(col) <= 0) | (F.col(col) >= n), F.lit(max(n - 1, 0)))
                           .otherwise(F.col(col) - 1).cast("double"))
    return df


def score_logistic(model: PipelineModel, df: DataFrame,
                   factors: dict[str, tuple[str, list]] | None = None):
    """Click probability per row (column ``score``)."""
    return model.transform(shift_baseline(df, factors or {}))


def logistic_terms(spark: SparkSession, model: PipelineModel, names: Sequence[str]) -> DataFrame:
    """(term, estimate, std_error, z_value, p_value), intercept first."""
    glm = model.stages[-1]
    summary = glm.summary
    coefs = list(glm.coefficients) + [glm.intercept]
    se, z = list(summary.coefficientStandardErrors), list(summary.tValues)
    terms = [*names, "intercept"]
    rows = [(t, float(b), float(s), float(zz), _two_sided_normal_p(zz))
            for t, b, s, zz in zip(terms, coefs, se, z)]
    rows = [rows[-1], *rows[:-1]]
    schema = "term string, estimate double, std_error double, z_value double, p_value double"
    return spark.createDataFrame(rows, schema)


def logistic_fit_statistics(spark: SparkSession, model: PipelineModel, n_rows: int) -> DataFrame:
    """(statistic, value): n, deviances, degrees of freedom and AIC."""
    glm = model.stages[-1]
    summary = glm.summary
    params = len(glm.coefficients) + 1
    residual = float(summary.deviance)
    rows = [("n", float(n_rows)), ("null_deviance", float(summary.nullDeviance)),
            ("residual_deviance", residual), ("df_null", float(n_rows - 1)),
            ("df_residual", float(n_rows - params)), ("aic", residual + 2.0 * params)]
    return spark.createDataFrame(rows, "statistic string, value double")


# ---------------------------------------------------------------- forests

def category_indexers(levels: dict[str, list[int]]) -> list[StringIndexerModel]:
    """Index each factor by its training levels in ascending numeric order; a
    level unseen in training gets its own extra index."""
    out = []
    for col, values in levels.items():
        model = StringIndexerModel.from_labels([str(v) for v in values], inputCol=f"__{col}_text",
                                               outputCol=f"__{col}_idx", handleInvalid="keep")
        out.append(model)
    return out


def with_factor_text(df: DataFrame, levels: dict[str, list[int]]) -> DataFrame:
    for col in levels:
        df = df.withColumn(f"__{col}_text", F.col(col).cast("int").cast("string"))
    return df


def in_key_order(rows: DataFrame, key: str) -> DataFrame:
    """The rows dealt out and sorted by their key, so that a fit does not depend on how they were stored."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(partitions, key).sortWithinPartitions(key)


def fit_forest(train: DataFrame, key: str, numeric: Sequence[str], levels: dict[str, list[int]] | None = None,
               label: str = "is_click", trees: int = FOREST_TREES, seed: int = 7,
               max_depth: int = FOREST_DEPTH, max_memory_mb: int = 1024,
               cache_node_ids: bool = True) -> PipelineModel:
    """Regression forest of ``trees`` trees, each on rows drawn without replacement.

    The 0/1 click is a number, so each tree predicts a click share and the
    forest's mean is a probability. Factors enter as categorical features.
    Node ids of the rows are cached between levels (checkpointed to the shared
    folder), so deep trees do not re-walk every row from the root. The same
    rows (with the unique ``key``) give the same forest in whatever order they
    are stored.
    """
    levels = levels or {}
    indexers = category_indexers(levels)
    inputs = [f"__{c}_idx" for c in levels] + list(numeric)
    p = len(inputs)
    max_bins = max(32, *[len(v) + 1 for v in levels.values()]) if levels else 32
    forest = RandomForestRegressor(
        featuresCol="__features", labelCol=label, predictionCol="score", numTrees=trees,
        bootstrap=False, subsamplingRate=FOREST_SUBSAMPLE,
        featureSubsetStrategy=str(max(1, p // 3)), minInstancesPerNode=FOREST_MIN_ROWS,
        maxDepth=max_depth, maxBins=max_bins, seed=seed, maxMemoryInMB=max_memory_mb,
        cacheNodeIds=cache_node_ids)
    pipeline = Pipeline(stages=[*indexers, VectorAssembler(inputCols=inputs, outputCol="__features"),
                                forest])
    return pipeline.fit(with_factor_text(in_key_order(train, key), levels).withColumn(label, F.col(label).cast("double")))


def score_forest(model: PipelineModel, df: DataFrame, levels: dict[str, list[int]] | None = None):
    return model.transform(with_factor_text(df, levels or {}))


def saved_levels(model: PipelineModel) -> dict[str, list[int]]:
    """The factor levels a fitted forest pipeline carries in its indexers."""
    out = {}
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel):
            name = stage.getInputCol()
            out[name[len("__"):-len("_text")]] = [int(v) for v in stage.labels]
    return out


def forest_of(model: PipelineModel):
    return model.stages[-1]


def forest_importance(spark: SparkSession, model: PipelineModel, names: Sequence[str]) -> DataFrame:
    """Impurity-decrease importance per feature, scaled to sum to 1."""
    imp = forest_of(model).featureImportances.toArray()
    return spark.createDataFrame([(n, float(v)) for n, v in zip(names, imp)],
                                 "feature string, importance double")


def tree_shapes(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Depth and node count of each tree, numbered from 1."""
    rows = [(i + 1, int(t.depth), int(t.numNodes)) for i, t in enumerate(forest_of(model).trees)]
    return spark.createDataFrame(rows, "tree int, depth int, num_nodes int")


def error_curve(model: PipelineModel, holdout: DataFrame, levels: dict[str, list[int]] | None = None,
                label: str = "is_click", every: int = 2) -> DataFrame:
    """Holdout mean squared error of the mean of the first k trees, k = every, 2*every, ...

    Every tree scores the holdout in one pass (one column per tree), and one
    aggregate computes all the errors.
    """
    stages = model.stages[:-1]
    scored = PipelineModel(stages=stages).transform(with_factor_text(holdout, levels or {}))
    trees = forest_of(model).trees
    for i, tree in enumerate(trees):
        scored = tree.setFeaturesCol("__features").setPredictionCol(f"__t{i}").transform(scored)
    preds = F.array(*[F.col(f"__t{i}") for i in range(len(trees))])
    ks = list(range(every, len(trees) + 1, every))
    y = F.col(label).cast("double")
    errors = F.transform(
        F.array(*[F.lit(k) for k in ks]),
        lambda k: F.pow(y - F.aggregate(F.slice(preds, 1, k), F.lit(0.0), lambda a, x: a + x)
                        / k.cast("double"), 2))
    per_row = scored.select(errors.alias("__e"))
    wide = per_row.agg(*[F.avg(F.col("__e")[i]).alias(f"k{k}") for i, k in enumerate(ks)])
    entries = [F.struct(F.lit(k).alias("num_trees"), F.col(f"k{k}").alias("mse")) for k in ks]
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.num_trees", "e.mse")


def _sees(key: str, tree: int | Column, seed: int) -> Column:
    """Whether a tree of a bagged forest is fitted on the row: decided by a hash of the row's key alone."""
    return unit_hash(tree + seed, key) < FOREST_SUBSAMPLE


def _pack_bagged(rows: DataFrame, key: str, features: Sequence[Feature], label: str, trees: int, seed: int) -> DataFrame:
    return pack(rows, features, label, F.array(*[_sees(key, t, seed).cast("tinyint") for t in range(trees)]), [1])


def grow_forest(train: DataFrame, key: str, numeric: Sequence[str], levels: dict[str, list[int]] | None = None,
                label: str = "is_click", trees: int = FOREST_TREES, seed: int = 7, max_depth: int = FOREST_DEPTH) -> Forest:
    """A forest like ``fit_forest``'s for any number of rows: see ``growing``.

    A hash of a row's key decides which trees are fitted on it (``_sees``), so
    the same rows give the same forest however they are stored.
    """
    levels = levels or {}
    bins = max([32, *[len(v) + 1 for v in levels.values()]])
    features = find_bins(train, key, numeric, levels, bins)
    blocks = _pack_bagged(train, key, features, label, trees, seed)
    grown = grow(blocks, features, [Plan(t) for t in range(trees)], max_depth, FOREST_MIN_ROWS, variance,
                 max(1, len(features) // 3), seed)
    blocks.unpersist()
    return Forest(features, grown)


@dataclass
class BaggedTree:
    """One tree of a bagged forest, used like a fitted MLlib tree: it reads an array of features."""

    forest: Forest
    features: str = "__features"
    prediction: str = "prediction"

    def setFeaturesCol(self, name: str) -> BaggedTree:
        return replace(self, features=name)

    def setPredictionCol(self, name: str) -> BaggedTree:
        return replace(self, prediction=name)

    def transform(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(self.prediction, self.forest.score(
            *[F.col(self.features)[i] for i in range(len(self.forest.features))]))


def fit_bagged_trees(train: DataFrame, key: str, numeric: Sequence[str], levels: dict[str, list[int]] | None = None,
                     label: str = "is_click", trees: int = FOREST_TREES, seed: int = 7,
                     max_depth: int = FOREST_DEPTH) -> tuple[DataFrame, list[BaggedTree]]:
    """The single trees of ``grow_forest``, and the rows with their features in one array: see ``out_of_bag_error``."""
    forest = grow_forest(train, key, numeric, levels, label, trees, seed, max_depth)
    rows = train.select(key, label, F.array(*[F.col(f.name).cast("double") for f in forest.features]).alias("__features"))
    return rows, [BaggedTree(Forest(forest.features, [tree])) for tree in forest.trees]


def out_of_bag_error(rows: DataFrame, trees: Sequence[BaggedTree], key: str, label: str = "is_click", seed: int = 7,
                     every: int = 2) -> DataFrame:
    """Error of the first k trees of a bagged forest on its own training rows, k = every, 2*every, ...

    Each row is predicted by those trees only that were not fitted on it; rows
    that all of the first k saw don't count. ``pct_variance`` is the error as a
    percentage of the label's variance. All trees score the rows in one pass.
    """
    features = trees[0].forest.features
    wide = rows.select(key, label, *[F.col("__features")[i].alias(f.name) for i, f in enumerate(features)])
    blocks = _pack_bagged(wide, key, features, label, len(trees), seed)
    sums = unseen_errors(blocks, Forest(features, [tree for t in trees for tree in t.forest.trees]), every)
    mse, share = F.try_divide("error", "oob_rows"), F.try_divide("clicks", "train_rows")
    return sums.select("num_trees", "train_rows", "oob_rows", mse.alias("mse"),
                       (100 * F.try_divide(mse, share * (1 - share))).alias("pct_variance"))


# ---------------------------------------------------------------- trees

#: Deepest level of a classification tree, in tuning and in the final fit alike.
TREE_DEPTH = 8
TREE_MIN_ROWS = 7


def entropy_tree(train: DataFrame, features: Sequence[str], label: str = "is_click",
                 weight: str | None = None, min_info_gain: float = 0.0, max_depth: int = TREE_DEPTH,
                 seed: int = 7) -> PipelineModel:
    """Classification tree with information-gain splits, at least 7 rows per leaf."""
    tree = DecisionTreeClassifier(featuresCol="__features", labelCol=label, impurity="entropy",
                                  minInstancesPerNode=TREE_MIN_ROWS, maxDepth=max_depth, maxBins=32,
                                  minInfoGain=min_info_gain, seed=seed, leafCol="leaf",
                                  probabilityCol="__probability", rawPredictionCol="__raw")
    if weight:
        tree = tree.setWeightCol(weight)
    stages = [VectorAssembler(inputCols=list(features), outputCol="__features"), tree]
    return Pipeline(stages=stages).fit(train.withColumn(label, F.col(label).cast("double")))


def click_probability(scored: DataFrame) -> DataFrame:
    """Add ``probability``: the tree's class-1 probability."""
    return scored.withColumn("probability", vector_to_array("__probability")[1])


def entropy_of(p: float) -> float:
    return 0.0 if p <= 0 or p >= 1 else -(p * math.log2(p) + (1 - p) * math.log2(1 - p))


def grow_click_trees(train: DataFrame, key: str, features: Sequence[str], draws: Column, plans: Sequence[Plan],
                     steps: Sequence[float] = (1,), label: str = "is_click") -> tuple[list[Feature], list[Tree], list[LeafCounts]]:
    """Trees like ``entropy_tree``'s, all grown together: one per plan, on rows weighted by its number in the array ``draws``.

    The weight is the number of ``steps`` that the drawn number reaches.

    Returns the bins of the features, the trees and, by leaf, each tree's counts of the rows it left out (weight 0).
    """
    found = find_bins(train, key, features, {}, 32)
    blocks = pack(train, found, label, draws, steps)
    trees = grow(blocks, found, plans, TREE_DEPTH, TREE_MIN_ROWS)
    unseen = count_unseen(blocks, found, plans, trees)
    blocks.unpersist()
    return found, trees, unseen


def tune_cost_tree(train: DataFrame, key: str, features: Sequence[str], draws: Column, reps: int, steps: Sequence[float],
                   costs: Sequence[float], complexities: Sequence[float], label: str = "is_click") -> DataFrame:
    """Accuracy over bootstrap resamples for each (miss cost, complexity) point.

    ``draws`` is an array of a row's random numbers, one for each of ``reps``
    resamples; the number of ``steps`` that one reaches is the row's weight.
    For each resample the tree is fitted with weight = resample weight x cost
    of the row's class, and scored on the rows the resample left out (weight
    0). Complexity is the least information gain a split must bring, relative
    to the entropy of the weighted root. One tree per (cost, resample) is
    fitted at the smallest complexity, and its left-out rows are counted by
    leaf; those counts give the accuracy of the trees of the larger
    complexities too (see ``cut_back``). All trees grow together, so the rows
    are read once per level.
    """
    spark = train.sparkSession
    base_rate = float(train.agg(F.avg(F.col(label).cast("double"))).first()[0] or 0.0)

    def root_entropy(cost: float) -> float:
        pos = base_rate * cost
        return entropy_of(pos / (pos + (1 - base_rate))) if base_rate > 0 else 0.0

    def accuracies(cost: float, tree: Node, counts: LeafCounts) -> list[float | None]:
        """Accuracy on the rows that the resample left out, for each complexity."""
        total = sum(map(sum, counts.values()))
        out = []
        for complexity in complexities:
            classes = cut_back(tree, complexity * root_entropy(cost))
            hits = sum(rows[int(classes[leaf])] for leaf, rows in counts.items())
            out.append(hits / total if total else None)
        return out

    fits = [(c, r) for c in costs for r in range(1, reps + 1)]
    _, trees, unseen = grow_click_trees(train, key, features, draws, [
        Plan(r - 1, float(c), min(complexities) * root_entropy(c)) for c, r in fits], steps, label)
    found = {(c, r): accuracies(c, grown_nodes(tree, c), counts) for (c, r), tree, counts in zip(fits, trees, unseen)}
    points = [(c, cp) for c in costs for cp in complexities]
    results = []
    for i, (cost, complexity) in enumerate(points):
        accs = [a for r in range(1, reps + 1) if (a := found[cost, r][i % len(complexities)]) is not None]
        mean = sum(accs) / len(accs) if accs else None
        sd = (math.sqrt(sum((a - mean) ** 2 for a in accs) / (len(accs) - 1))
              if len(accs) > 1 else None)
        results.append((float(cost), float(complexity), mean, sd))
    best = max(results, key=lambda r: (r[2] if r[2] is not None else -1.0, r[1], -r[0]))
    rows = [(c, cp, acc, sd, (c, cp) == (best[0], best[1])) for c, cp, acc, sd in results]
    schema = T.StructType([T.StructField("cost", T.DoubleType()),
                           T.StructField("complexity", T.DoubleType()),
                           T.StructField("accuracy", T.DoubleType()),
                           T.StructField("accuracy_sd", T.DoubleType()),
                           T.StructField("selected", T.BooleanType())])
    return spark.createDataFrame(rows, schema)
