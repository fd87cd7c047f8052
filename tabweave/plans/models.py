"""Model jobs: each trains on the training rows of a project table and returns
coefficients or held-out predictions."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression, OneVsRest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabweave.models import bayes, boosting, ensembles, gradients, linear, neighbors, network, store
from tabweave.models.rows import blocks_of
from tabweave.operators import preprocess as pp
from tabweave.operators import quantiles
from tabweave.plans.preprocessing import HOUSE_FEATURES, below_median, fit_loan_preprocessor
from tabweave.plans.splits import distinct_blocks
from tabweave.session import run_dir, table

LOAN_FEATURES = ["score_band", "income", "amount", "age", "employment_years",
                 "household_size", "has_cosigner"]
LOGISTIC_FEATURES = ["income", "amount", "score_band", "has_cosigner"]


def exact_percentile(df: DataFrame, col: str, q: float) -> float:
    """Percentile with linear interpolation between order statistics."""
    n = df.where(F.col(col).isNotNull()).count()
    pos = q * (n - 1)
    lo, hi = quantiles.kth_values(df, [(col, math.floor(pos) + 1), (col, math.ceil(pos) + 1)])
    return lo + (pos - math.floor(pos)) * (hi - lo)


# ------------------------------------------------------------ data splits ----

def spread(df: DataFrame) -> DataFrame:
    """The rows over as many partitions as tasks can run at once, or more where there are more."""
    parts = max(df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(parts)


def loan_split(spark: SparkSession, data_dir: str):
    """Labelled loans split at the 80th percentile of app_id, features filled
    with training medians (has_cosigner: false); labels indexed in sorted order."""
    loans = table(spark, data_dir, "loan_applications")
    cut = exact_percentile(loans, "app_id", 0.8)
    labelled = loans.where(F.col("outcome").isNotNull())
    train_raw = labelled.where(F.col("app_id") < F.lit(cut))
    nums = [c for c in LOAN_FEATURES if c != "has_cosigner"]
    med = pp.fit_medians(train_raw, nums)
    classes = [r[0] for r in train_raw.select("outcome").distinct().orderBy("outcome").collect()]
    lookup = F.create_map(*[x for i, c in enumerate(classes) for x in (F.lit(c), F.lit(float(i)))])

    def prep(df):
        return df.select("app_id", "outcome", lookup[F.col("outcome")].alias("label"),
                         *[pp.fill_numeric(c, med[c]).alias(c) for c in nums],
                         F.coalesce(F.col("has_cosigner"), F.lit(False)).cast("double")
                         .alias("has_cosigner"))
    train = spread(prep(train_raw)).persist()
    test = prep(labelled.where(F.col("app_id") >= F.lit(cut)))
    return train, test, classes


def house_split(spark: SparkSession, data_dir: str):
    """Distinct blocks with a target, split at the 80th percentile of block_id,
    features filled with training medians."""
    blocks = distinct_blocks(spark, data_dir)
    cut = exact_percentile(blocks, "block_id", 0.8)
    has_y = blocks.where(F.col("med_house_val").isNotNull() & ~F.isnan("med_house_val"))
    train_raw = has_y.where(F.col("block_id") < F.lit(cut))
    med = pp.fit_medians(train_raw, HOUSE_FEATURES)

    def prep(df):
        return df.select("block_id", F.col("med_house_val").alias("label"),
                         *[pp.fill_numeric(c, med[c]).alias(c) for c in HOUSE_FEATURES])
    return spread(prep(train_raw)).persist(), prep(has_y.where(F.col("block_id") >= F.lit(cut)))


def complete_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct blocks whose target and eight features are all present."""
    df = distinct_blocks(spark, data_dir)
    for c in HOUSE_FEATURES + ["med_house_val"]:
        df = df.where(F.col(c).isNotNull() & ~F.isnan(c))
    return df


def assembled(df: DataFrame, features: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol="features").transform(df)


def standardized(train: DataFrame, test: DataFrame, features: list[str]):
    mom = pp.fit_moments(train, {f: None for f in features})
    cols = lambda d, keep: d.select(*keep, *[pp.scaled(f, None, *mom[f]).alias(f)
                                             for f in features])
    return cols, mom


def decode(classes: list[str]) -> F.Column:
    return pp.decode_labels(F.col("prediction"), classes).alias("prediction")


# ---------------------------------------------------------- linear models ----

def _coef_rows(intercept, coefs, names, lead=()):
    return [(*lead, "intercept", float(intercept))] + \
        [(*lead, n, float(b)) for n, b in zip(names, coefs)]


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients of house value on the eight block features."""
    g = linear.gram(complete_blocks(spark, data_dir), HOUSE_FEATURES, "med_house_val")
    a, b = linear.ridge_solve(g, 0.0)
    return spark.createDataFrame(_coef_rows(a, b, HOUSE_FEATURES),
                                 "term string, coefficient double")


def fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge coefficients (SSE + alpha |b|^2) for alpha 0.1, 1 and 10."""
    g = linear.gram(complete_blocks(spark, data_dir), HOUSE_FEATURES, "med_house_val")
    rows = []
    for alpha in (0.1, 1.0, 10.0):
        a, b = linear.ridge_solve(g, alpha)
        rows += _coef_rows(a, b, HOUSE_FEATURES, (alpha,))
    return spark.createDataFrame(rows, "alpha double, term string, coefficient double")


def fit_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso coefficients for alpha 0.001, 0.01, 0.1 and 1."""
    g = linear.gram(complete_blocks(spark, data_dir), HOUSE_FEATURES, "med_house_val")
    rows = []
    for alpha in (0.001, 0.01, 0.1, 1.0):
        a, b = linear.elastic_net_solve(g, alpha, 1.0)
        rows += _coef_rows(a, b, HOUSE_FEATURES, (alpha,))
    return spark.createDataFrame(rows, "alpha double, term string, coefficient double")


def fit_elasticnet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net coefficients over alpha 0.01, 0.1, 1 and l1_ratio 0.2, 0.5, 0.8."""
    g = linear.gram(complete_blocks(spark, data_dir), HOUSE_FEATURES, "med_house_val")
    rows = []
    for alpha in (0.01, 0.1, 1.0):
        for ratio in (0.2, 0.5, 0.8):
            a, b = linear.elastic_net_solve(g, alpha, ratio)
            rows += _coef_rows(a, b, HOUSE_FEATURES, (alpha, ratio))
    return spark.createDataFrame(rows, "alpha double, l1_ratio double, term string, "
                                       "coefficient double")


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression of repayment for C 0.1, 1 and 10 (Newton steps)."""
    df = table(spark, data_dir, "loan_applications")
    for c in ["repaid"] + LOGISTIC_FEATURES:
        df = df.where(F.col(c).isNotNull())
    df = df.where(~F.isnan("income")).select(
        F.col("repaid").cast("double").alias("repaid"),
        *[F.col(c).cast("double").alias(c) for c in LOGISTIC_FEATURES]).persist()
    rows = []
    for c in (0.1, 1.0, 10.0):
        a, b, _ = linear.logistic_newton(df, LOGISTIC_FEATURES, "repaid", c)
        rows += _coef_rows(a, b, LOGISTIC_FEATURES, (c,))
    df.unpersist()
    return spark.createDataFrame(rows, "C double, term string, coefficient double")


# -------------------------------------------------------------- tree models ----

def _house_tree_predictions(spark, data_dir, estimator) -> DataFrame:
    train, test = house_split(spark, data_dir)
    model = estimator.fit(assembled(train, HOUSE_FEATURES))
    out = model.transform(assembled(test, HOUSE_FEATURES))
    return out.select("block_id", F.col("prediction").cast("double"))


def fit_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """One regression tree of house value (depth up to 30, split size 2) scored on held-out blocks."""
    train, test = house_split(spark, data_dir)
    return ensembles.forest_predictions(train, test.drop("label"), HOUSE_FEATURES, 0, "single")


def _tables(train: DataFrame, features: list[str], classes: int) -> ensembles.Tables:
    return ensembles.Tables(blocks_of([(train, features)]), classes)


def fit_extra_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 trees with randomly drawn split thresholds, each grown on all training rows, scored on
    held-out blocks."""
    train, test = house_split(spark, data_dir)
    return ensembles.forest_predictions(train, test.drop("label"), HOUSE_FEATURES, 0, "extra", 100)


def fit_adaboost_regress(spark: SparkSession, data_dir: str) -> DataFrame:
    """50 rounds of depth-3 trees on reweighted rows, joined by a weighted median (AdaBoost.R2),
    scored on held-out blocks."""
    train, test = house_split(spark, data_dir)
    model = ensembles.fit_reweighted(_tables(train, HOUSE_FEATURES, 0), [{"n_estimators": 50}])[0][0]
    return store.predicted(model, test.select("block_id", *HOUSE_FEATURES), HOUSE_FEATURES)


def fit_svr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support vector regression of house value (C = 1, errors up to 0.1 are free) with a radial
    kernel, approximated by random cosines, on held-out blocks."""
    train, test = house_split(spark, data_dir)
    tables = _tables(train, HOUSE_FEATURES, 0)
    plan = gradients.Plan("tube", penalty=1 / tables.counts[0], kernel="rbf", steps=800, rate=0.05)
    model = gradients.fit_networks(tables, [plan])[0][0]
    return store.predicted(model, test.select("block_id", *HOUSE_FEATURES), HOUSE_FEATURES)


def fit_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 rounds of depth-3 boosted trees, rate 0.1, scored on held-out blocks."""
    est = GBTRegressor(maxIter=100, stepSize=0.1, maxDepth=3, seed=42, labelCol="label")
    return _house_tree_predictions(spark, data_dir, est)


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bagged forest of 100 trees predicting loan outcome on held-out loans."""
    train, test, classes = loan_split(spark, data_dir)
    out = ensembles.forest_predictions(train, test.select("app_id", *LOAN_FEATURES), LOAN_FEATURES, len(classes), "bagged", 100)
    return out.select("app_id", decode(classes))


# Boosted-tree presets standing in for external boosting libraries:
# name -> (rounds, learning rate, depth); 31 leaves fit within depth 5.
BOOSTED_PRESETS = {"preset_depth6": (100, 0.1, 6), "preset_leaves31": (100, 0.1, 5),
                   "preset_depth8": (100, 0.1, 8)}


def fit_boosted_presets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three boosted-tree presets (one-vs-rest, scores normalised) predicting
    loan outcome on held-out loans."""
    train, test, classes = loan_split(spark, data_dir)
    tr = assembled(train, LOAN_FEATURES).persist()
    te = assembled(test, LOAN_FEATURES)

    def run(item):
        name, (rounds, rate, depth) = item
        return name, boosting.fit_gbt_ovr(tr, len(classes), rounds, rate, depth)
    # presets are independent, so they train as concurrent Spark jobs
    with ThreadPoolExecutor(max_workers=len(BOOSTED_PRESETS)) as pool:
        fitted = list(pool.map(run, BOOSTED_PRESETS.items()))
    outs = []
    for name, models in fitted:
        pred = boosting.predict_gbt_ovr(models, te, len(classes))
        outs.append(pred.select(F.lit(name).alias("preset"), "app_id", decode(classes)))
    out = outs[0]
    for o in outs[1:]:
        out = out.unionByName(o)
    return out


def fit_adaboost(spark: SparkSession, data_dir: str) -> DataFrame:
    """50 rounds of reweighted stumps (SAMME) predicting loan outcome."""
    train, test, classes = loan_split(spark, data_dir)
    model = ensembles.fit_reweighted(_tables(train, LOAN_FEATURES, len(classes)), [{"n_estimators": 50}])[0][0]
    return store.predicted(model, test.select("app_id", *LOAN_FEATURES), LOAN_FEATURES).select("app_id", decode(classes))


# ---------------------------------------------------------- other learners ----

def _knn_inputs(spark, data_dir):
    train, test = house_split(spark, data_dir)
    mom = pp.fit_moments(train, {f: None for f in HOUSE_FEATURES})
    tr = train.select("block_id", "label", *[pp.scaled(f, None, *mom[f]).alias(f)
                                              for f in HOUSE_FEATURES])
    te = test.select("block_id", *[pp.scaled(f, None, *mom[f]).alias(f) for f in HOUSE_FEATURES])
    return tr, te


def knn_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 5-nearest-neighbour regression on standardised features."""
    tr, te = _knn_inputs(spark, data_dir)
    nn = neighbors.nearest(tr, te, "block_id", HOUSE_FEATURES, "label", k=5, exact=True)
    return nn.groupBy("block_id").agg(F.avg("_y").alias("prediction"),
                                      F.max("distance").alias("max_distance"))


def approx_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5 nearest neighbours: regions that could only hold slightly nearer rows are
    not searched; every reported distance is exact."""
    tr, te = _knn_inputs(spark, data_dir)
    nn = neighbors.nearest(tr, te, "block_id", HOUSE_FEATURES, "label", k=5, exact=False)
    return nn.select("block_id", F.col("rank").cast("int"), "neighbor_id", "distance")


def fit_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes posteriors and predictions for held-out loans."""
    train, test, classes = loan_split(spark, data_dir)
    model = bayes.fit_gaussian_nb(train, LOAN_FEATURES, "outcome")
    return bayes.predict_nb(model, test).select("app_id", "prediction", "probability")


def _standard_loans(spark, data_dir):
    train, test, classes = loan_split(spark, data_dir)
    mom = pp.fit_moments(train, {f: None for f in LOAN_FEATURES})
    sc = lambda d: d.select("app_id", "label", *[pp.scaled(f, None, *mom[f]).alias(f)
                                                 for f in LOAN_FEATURES])
    return sc(train), sc(test), classes


def fit_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear hinge-loss classifier, C = 1, one-versus-rest on standardised features."""
    train, test, classes = _standard_loans(spark, data_dir)
    n = train.count()
    svc = LinearSVC(regParam=1.0 / n, maxIter=200, labelCol="label")
    model = OneVsRest(classifier=svc, labelCol="label").fit(assembled(train, LOAN_FEATURES))
    out = model.transform(assembled(test, LOAN_FEATURES))
    return out.select("app_id", decode(classes))


def fit_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """One hidden layer of 64 units on standardised features, 500 steps over all rows with an L2
    weight of 1e-4; class probabilities of held-out loans."""
    train, test, classes = loan_split(spark, data_dir)
    plan = gradients.Plan("log", (64,), 1e-4, steps=500)
    model = gradients.fit_networks(_tables(train, LOAN_FEATURES, len(classes)), [plan])[0][0]

    def score(frames):
        for frame in frames:
            shares = model.probabilities(frame[LOAN_FEATURES].to_numpy(float))
            yield pd.DataFrame({"app_id": frame["app_id"], "prediction": [classes[k] for k in shares.argmax(1)], "probability": list(shares)})

    numbers = [F.col(c).cast("double").alias(c) for c in LOAN_FEATURES]
    return test.select("app_id", *numbers).mapInPandas(score, "app_id long, prediction string, probability array<double>")


def fit_mlp_dropout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-parallel 64-32 ReLU network with dropout predicting house value."""
    train, test = house_split(spark, data_dir)
    mom = pp.fit_moments(train, {f: None for f in HOUSE_FEATURES})
    sc = lambda d, keep: d.select(*keep, *[pp.scaled(f, None, *mom[f]).alias(f)
                                           for f in HOUSE_FEATURES])
    params = network.train_regressor(sc(train, ["label"]), HOUSE_FEATURES, "label")
    return network.predict_regressor(sc(test, ["block_id"]), params, HOUSE_FEATURES,
                                     ["block_id"])


# ------------------------------------------------------- saved-model scoring ----

def train_loan_classifier(train: DataFrame, fitted: pp.FittedPreprocessor, classes: list[str]):
    feats = fitted.feature_names(train)
    lookup = F.create_map(*[x for i, c in enumerate(classes) for x in (F.lit(c), F.lit(float(i)))])
    data = fitted.transform(train.withColumn("label", lookup[F.col("outcome")]), ["label"])
    pipe = Pipeline(stages=[VectorAssembler(inputCols=feats, outputCol="features"),
                            LogisticRegression(maxIter=200, regParam=1e-3, labelCol="label")])
    return pipe.fit(data), feats


def score_loans(model: PipelineModel, fitted: pp.FittedPreprocessor, df: DataFrame,
                classes: list[str]) -> DataFrame:
    scored = model.transform(fitted.transform(df, ["app_id"]))
    return scored.select(fitted.kept_key(df, "app_id").alias("app_id"), decode(classes),
                         vector_to_array("probability").alias("probability"))


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an outcome classifier on loans below the median app_id, save it with
    its preprocessor, load both back and score every loan; the scores are
    written as a table."""
    loans = table(spark, data_dir, "loan_applications")
    fitted, _ = fit_loan_preprocessor(loans, exclude=["app_id", "repaid"])
    train = below_median(loans, "app_id").where(F.col("outcome").isNotNull())
    classes = [r[0] for r in train.select("outcome").distinct().orderBy("outcome").collect()]
    model, _ = train_loan_classifier(train, fitted, classes)
    out = run_dir(spark, "score_with_saved_model")
    model.write().overwrite().save(f"{out}/model")
    fitted.save(spark, f"{out}/preprocessor")
    spark.createDataFrame([(c,) for c in classes], "label string").coalesce(1).write.mode(
        "overwrite").parquet(f"{out}/labels")
    loaded = PipelineModel.load(f"{out}/model")
    loaded_pp = pp.FittedPreprocessor.load(spark, f"{out}/preprocessor")
    labels = [r[0] for r in spark.read.parquet(f"{out}/labels").orderBy("label").collect()]
    score_loans(loaded, loaded_pp, loans, labels).write.mode("overwrite").parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")
