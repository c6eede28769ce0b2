"""Lesion classifiers: scaling, feature scores and selection, neighbour and centroid rules, MLlib
models and their test metrics.

Every job starts from the per-image feature rows of :mod:`tessera.plans.lesions` and the split
column of the label table.  Scaling is always fitted on the 'training' split and applied to all
rows; models are fitted on 'training' and scored on 'test'.  The binary target is melanoma (1)
against every other diagnosis (0).
"""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import agreement
from tessera.operators import models as M
from tessera.plans import lesions as L
from tessera.sources import storage

TRAIN, TEST = "training", "test"
CLASSES = ["healthy", "keratosis", "melanoma"]
SHAPES = L.SHAPE_FEATURES
ALL_FEATURES = L.SHAPE_FEATURES + L.COLOUR_FEATURES
K = 5
SEED = 42
NOISE_COLUMNS = 10
FOLDS = 5
LASSO_ALPHA = 0.01
SVM_PENALTIES = [1e-3, 1e-2, 1e-1, 1.0, 10.0, 100.0]


def shape_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled images with all three shape features (image_id, split, class, features)."""
    labels = L.label_table(spark, data_dir).select("image_id", "split", "class")
    feats = L.Shapes(L.images(spark, data_dir)).features().select("image_id", *SHAPES)
    rows = labels.join(feats, "image_id", "inner")
    return rows.dropna(subset=SHAPES)


def scaled(rows: DataFrame, features: list[str]) -> DataFrame:
    """z-scores fitted on the training split (population SD), applied to every row."""
    params = M.fit_standardizer(rows, features, F.col("split") == TRAIN)
    return M.apply_standardizer(rows, params)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape features of every labelled image as z-scores fitted on the training split."""
    return scaled(shape_rows(spark, data_dir), SHAPES).select("image_id", "split", "class", *SHAPES)


def with_target(df: DataFrame) -> DataFrame:
    """All rows with ``label`` = 1 for melanoma, else 0 (also for images with both diagnoses)."""
    return df.withColumn("label", (F.col("class") == "melanoma").cast("int"))


def one_diagnosis(df: DataFrame) -> DataFrame:
    """Rows of the three diagnosis classes, without images that have both diagnoses."""
    return df.where(F.col("class").isin(*CLASSES))


def nearest_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of the nearest training-class mean for each test lesion."""
    rows = standardize(spark, data_dir)
    train, test = rows.where(F.col("split") == TRAIN), rows.where(F.col("split") == TEST)
    return M.nearest_centroid(train, test, SHAPES, "class").select("image_id", "class", "prediction")


def knn_classify(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Majority class of the k nearest training lesions for each test lesion."""
    rows = standardize(spark, data_dir)
    train, test = rows.where(F.col("split") == TRAIN), rows.where(F.col("split") == TEST)
    return M.knn_predict(train, test, SHAPES, "image_id", "class", k).select("image_id", "class", "prediction")


def _binary_sets(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = M.assemble(with_target(standardize(spark, data_dir)), SHAPES)
    return rows.where(F.col("split") == TRAIN), rows.where(F.col("split") == TEST)


def polynomial_svm(spark: SparkSession, data_dir: str, folds: int = FOLDS) -> DataFrame:
    """Least-squares support vector classifier on the degree-2 feature map of the scaled shape
    features (every feature and every product of two).

    The fit needs only the Gram moments of the mapped training rows, gathered per fold in one
    aggregation; the penalty is the grid value with the smallest cross-validated error, and the
    test rows are scored by a Column expression."""
    rows = with_target(standardize(spark, data_dir))
    mapped = rows.withColumns({f"__p{i}": c for i, c in enumerate(M.polynomial_columns(SHAPES).values())})
    names = [c for c in mapped.columns if c.startswith("__p")]
    train = mapped.where(F.col("split") == TRAIN).withColumn("__y", 2.0 * F.col("label") - 1.0)
    moments = M.fold_moments(train, names, "__y", folds, "image_id", SEED)
    test = mapped.where(F.col("split") == TEST)
    if not moments:
        return test.select("image_id", "label", F.lit(0).alias("prediction"))
    beta, b, _ = M.ls_svm_fit(moments, len(names), SVM_PENALTIES)
    return test.select("image_id", "label", (M.linear_score(beta, b, names) > 0).cast("int").alias("prediction"))


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision tree of depth at most 5 predicting melanoma."""
    train, test = _binary_sets(spark, data_dir)
    tree = DecisionTreeClassifier(labelCol="label", maxDepth=5, seed=SEED)
    return M.fit_predict_binary(tree, train, test).select("image_id", "label", "prediction")


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest of 100 trees of depth 2 predicting melanoma (seeded)."""
    train, test = _binary_sets(spark, data_dir)
    forest = RandomForestClassifier(labelCol="label", numTrees=100, maxDepth=2, seed=SEED)
    return M.fit_predict_binary(forest, train, test).select("image_id", "label", "prediction")


def lesion_classifier_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of 1-, 3- and 5-nearest neighbours, nearest centroid and a depth-5 tree on
    melanoma against the rest; the metric table is written and read back."""
    rows = storage.reliable_checkpoint(with_target(one_diagnosis(standardize(spark, data_dir))))
    train, test = rows.where(F.col("split") == TRAIN), rows.where(F.col("split") == TEST)
    preds = []
    for k in (1, 3, 5):
        p = M.knn_predict(train, test, SHAPES, "image_id", "label", k)
        preds.append(p.select(F.lit(f"knn_{k}").alias("model"), "label", "prediction"))
    nc = M.nearest_centroid(train, test, SHAPES, "label")
    preds.append(nc.select(F.lit("nearest_centroid").alias("model"), "label", "prediction"))
    tree = DecisionTreeClassifier(labelCol="label", maxDepth=5, seed=SEED)
    dt = M.fit_predict_binary(tree, M.assemble(train, SHAPES), M.assemble(test, SHAPES))
    preds.append(dt.select(F.lit("decision_tree").alias("model"), "label", "prediction"))
    allp = preds[0]
    for p in preds[1:]:
        allp = allp.unionByName(p)
    scores = agreement.binary_scores(allp, ["model"]).select(
        "model", F.col("n").alias("n_test"), "accuracy", "precision", "recall", "f1")
    return storage.write_and_reload(scores, "lesion_classifier_metrics")


def feature_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable rows of the seven-feature table with the melanoma target, scaled on training rows."""
    rows = L.feature_rows(spark, data_dir).where(F.col("status") == "ok")
    rows = storage.reliable_checkpoint(with_target(one_diagnosis(rows)).select("image_id", "split", "class", "label", *ALL_FEATURES))
    return scaled(rows, ALL_FEATURES)


def select_k_best(spark: SparkSession, data_dir: str, k: int = 2, bins: int = 10) -> DataFrame:
    """Binned mutual information of each feature with the melanoma target on training rows; the
    best k are flagged."""
    train = feature_table_rows(spark, data_dir).where(F.col("split") == TRAIN)
    return M.rank_scores(M.mutual_information(train, ALL_FEATURES, "label", bins), k)


def noise_probe(spark: SparkSession, data_dir: str, bins: int = 10, seed: int = SEED) -> DataFrame:
    """Ten uniform(0, 0.1) noise columns scored by mutual information beside the real features;
    real features that rank below every noise column carry no usable signal."""
    train = feature_table_rows(spark, data_dir).where(F.col("split") == TRAIN)
    noise = [f"noise_{i}" for i in range(1, NOISE_COLUMNS + 1)]
    probed = train.withColumns({c: M.uniform_noise(F.col("image_id"), i, seed) for i, c in enumerate(noise, 1)})
    ranked = M.rank_scores(M.mutual_information(probed, ALL_FEATURES + noise, "label", bins), len(ALL_FEATURES))
    best_noise = F.max(F.when(F.col("feature").startswith("noise_"), F.col("score"))).over(Window.partitionBy())
    return ranked.select("feature", F.col("feature").startswith("noise_").alias("is_noise"), "score", "rank",
                         (F.col("score") > F.coalesce(best_noise, F.lit(float("-inf")))).alias("above_noise"))


def lasso_selection(spark: SparkSession, data_dir: str, margin: float = 0.01) -> DataFrame:
    """Lasso on the scaled features with the penalty chosen by cross-validation; a feature is kept
    when |coefficient| exceeds the third largest |coefficient| plus ``margin``."""
    train = M.assemble(feature_table_rows(spark, data_dir).where(F.col("split") == TRAIN), ALL_FEATURES)
    train = train.withColumn("label", F.col("label").cast("double"))
    n = train.count()
    lasso = LinearRegression(labelCol="label", elasticNetParam=1.0, standardization=False, regParam=LASSO_ALPHA)
    if n >= 2 * FOLDS:
        grid = ParamGridBuilder().addGrid(lasso.regParam, [1e-4, 1e-3, 1e-2, 1e-1, 1.0]).build()
        cv = CrossValidator(estimator=lasso, estimatorParamMaps=grid, numFolds=FOLDS, seed=SEED,
                            evaluator=RegressionEvaluator(labelCol="label", metricName="mse"))
        model = cv.fit(train).bestModel
        coefs, reg = list(model.coefficients), model.getRegParam()
    elif n > 0:
        model = lasso.fit(train)
        coefs, reg = list(model.coefficients), LASSO_ALPHA
    else:
        coefs, reg = [0.0] * len(ALL_FEATURES), None
    coefs = [float(c) for c in coefs]
    imp = sorted((abs(c) for c in coefs), reverse=True)
    cut = (imp[2] if len(imp) >= 3 else imp[-1]) + margin
    rows = [(f, c, abs(c), cut, bool(abs(c) > cut), reg) for f, c in zip(ALL_FEATURES, coefs)]
    return spark.createDataFrame(rows, "feature string, coefficient double, importance double, threshold double, "
                                       "selected boolean, reg_param double")


def sequential_selection(spark: SparkSession, data_dir: str, n_select: int = 2, alpha: float = LASSO_ALPHA,
                         folds: int = FOLDS) -> DataFrame:
    """Greedy forward and backward choice of ``n_select`` features by cross-validated lasso R².

    The per-fold moments come from one aggregation; each candidate subset is then fitted on the
    driver from its small Gram matrices."""
    train = feature_table_rows(spark, data_dir).where(F.col("split") == TRAIN)
    moments = M.fold_moments(train, ALL_FEATURES, "label", folds, "image_id", SEED)
    rows = []
    for direction in ("forward", "backward"):
        for step, feature, score in M.sequential_selection(moments, ALL_FEATURES, n_select, alpha, direction):
            rows.append((direction, step, feature, None if score != score else float(score)))
    return spark.createDataFrame(rows, "direction string, step int, feature string, cv_r2 double")

