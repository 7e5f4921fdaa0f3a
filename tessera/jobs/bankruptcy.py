"""Bankruptcy prediction over the ``companies`` table: profiling, scaling,
folds, eight classifiers, their metrics and the cross-validation report.

The split for the single-model jobs trains on 2006-2008 and scores 2009,
with min-max scaling fitted on the training rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.ml import classify as C
from tessera.operators.ml import metrics as M
from tessera.operators.ml import prepare as P
from tessera.runtime import cut_lineage, scratch_dir
from tessera.sources.csv import csv_sink
from tessera.sources.tables import COMPANY_FEATURES, read_table

FEATURES = COMPANY_FEATURES
TRAIN_LAST_YEAR, SCORE_YEAR = 2008, 2009
SEED, FOLDS, RATIO = 42, 4, 3


def _companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "companies")


def usable_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.usable_rows(_companies(spark, data_dir), FEATURES)


def train_and_score(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Usable 2006-2008 rows for training and 2009 rows for scoring, scaled
    with the training minimum and maximum."""
    usable = usable_companies(spark, data_dir)
    train = usable.where(F.col("year") <= TRAIN_LAST_YEAR)
    score = usable.where(F.col("year") == SCORE_YEAR)
    ranges = P.feature_ranges(train, FEATURES)
    feats = F.array(*[P.minmax_expr(f, *ranges[f]).cast("double") for f in FEATURES]).alias("features")
    return (train.select("company_id", feats, "label").cache(),
            score.select("company_id", feats, "label").cache())


def _classify(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        train, score = train_and_score(spark, data_dir)
        return C.CLASSIFIERS[name](train, score)

    job.__name__ = f"classify_{name}"
    job.__doc__ = f"Bankruptcy prediction with the {name} classifier: train on 2006-2008, score 2009."
    return job


classify_lda = _classify("lda")
classify_logistic = _classify("logistic")
classify_gaussian_nb = _classify("gaussian_nb")
classify_knn = _classify("knn")
classify_tree = _classify("tree")
classify_forest = _classify("forest")
classify_boosted = _classify("boosted")
classify_svm = _classify("svm")

_F = FEATURES
_USABLE = "status IN (1, 2) AND " + " AND ".join(f"{f} IS NOT NULL AND NOT isnan({f})" for f in _F)
_SCALED_CTE = f"""
WITH u AS (SELECT *, (status = 2)::INTEGER AS label FROM companies WHERE {_USABLE}),
tr AS (SELECT * FROM u WHERE year <= 2008),
rg AS (SELECT {", ".join(f"min({f}) AS lo_{f}, max({f}) AS hi_{f}" for f in _F)} FROM tr),
sc AS (SELECT u.company_id, u.label, u.year,
              [{", ".join(f"CASE WHEN hi_{f} = lo_{f} THEN 0.0 ELSE (u.{f} - lo_{f}) / (hi_{f} - lo_{f}) END" for f in _F)}] AS x
       FROM u, rg)
"""

CLASSIFY_KNN_SQL = _SCALED_CTE + f"""
, t AS (SELECT * FROM sc WHERE year <= 2008), s AS (SELECT * FROM sc WHERE year = 2009),
pairs AS (SELECT s.company_id AS sid, s.label AS slabel, t.company_id AS tid, t.label AS tl,
                 sqrt({" + ".join(f"(s.x[{i + 1}] - t.x[{i + 1}]) * (s.x[{i + 1}] - t.x[{i + 1}])" for i in range(len(_F)))}) AS dist
          FROM s, t),
top AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY sid ORDER BY dist, tid) <= 5)
SELECT sid AS company_id, any_value(slabel)::INTEGER AS label, (sum(tl) >= 3)::INTEGER AS prediction,
       sum(tl) / 5.0 AS score FROM top GROUP BY sid
"""

CLASSIFY_GAUSSIAN_NB_SQL = _SCALED_CTE + f"""
, t AS (SELECT * FROM sc WHERE year <= 2008), s AS (SELECT * FROM sc WHERE year = 2009),
eps AS (SELECT 1e-9 * greatest({", ".join(f"var_pop(x[{i + 1}])" for i in range(len(_F)))}) AS e FROM t),
cls AS (SELECT label, count(*) AS n, {", ".join(f"avg(x[{i + 1}]) AS m{i}, var_pop(x[{i + 1}]) AS v{i}" for i in range(len(_F)))}
        FROM t GROUP BY label),
ll AS (SELECT s.company_id, s.label AS slabel, c.label,
              ln(c.n / (SELECT count(*) FROM t)) + {" + ".join(f"(-0.5 * ln(2 * pi() * (c.v{i} + eps.e)) - pow(s.x[{i + 1}] - c.m{i}, 2) / (2 * (c.v{i} + eps.e)))" for i in range(len(_F)))} AS l
       FROM s, cls c, eps)
SELECT company_id, any_value(slabel)::INTEGER AS label,
       (1 / (1 + exp(max(l) FILTER (WHERE label = 0) - max(l) FILTER (WHERE label = 1))) > 0.5)::INTEGER AS prediction,
       1 / (1 + exp(max(l) FILTER (WHERE label = 0) - max(l) FILTER (WHERE label = 1))) AS score
FROM ll GROUP BY company_id
"""


def _lda_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    train, score = train_and_score(spark, data_dir)
    return C.classify_lda(train, score)


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion cells of the discriminant-analysis predictions for 2009."""
    return M.confusion_counts(_lda_predictions(spark, data_dir))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the discriminant-analysis predictions."""
    return M.binary_metrics(M.confusion_counts(_lda_predictions(spark, data_dir)))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of the discriminant-analysis scores."""
    return M.roc_auc(_lda_predictions(spark, data_dir))


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per company column."""
    return P.missing_report(_companies(spark, data_dir))


_COLS = ["company_id", *_F, "sector", "employees", "audited", "status", "year"]
MISSING_VALUE_REPORT_SQL = "WITH m AS (SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL{f' OR isnan({c})' if c in _F else ''}) AS {c}" for c in _COLS
) + " FROM companies), l AS (UNPIVOT m ON " + ", ".join(_COLS) + """ INTO NAME column_name VALUE missing)
SELECT column_name, missing::BIGINT AS missing, max(missing) OVER () > 0 AS any_missing_in_table FROM l
"""


def class_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Healthy and bankrupt counts per year."""
    return P.class_counts_by_year(_companies(spark, data_dir))


CLASS_COUNTS_BY_YEAR_SQL = """
SELECT year, count(*) FILTER (WHERE status = 1)::BIGINT AS healthy, count(*) FILTER (WHERE status = 2)::BIGINT AS bankrupt
FROM companies WHERE status IN (1, 2) GROUP BY year
"""


def class_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact per-class feature statistics and box-plot whiskers."""
    return P.class_feature_stats(_companies(spark, data_dir), FEATURES, "company_id")


_LONG_CTE = """
WITH l AS (SELECT CASE WHEN status = 1 THEN 'Healthy' ELSE 'Bankrupt' END AS class, feature, value
           FROM (UNPIVOT (SELECT status, """ + ", ".join(_F) + """ FROM companies WHERE status IN (1, 2))
                 ON """ + ", ".join(_F) + """ INTO NAME feature VALUE value)
           WHERE value IS NOT NULL AND NOT isnan(value))
"""

CLASS_FEATURE_STATS_SQL = _LONG_CTE + """
, s AS (SELECT class, feature, count(*)::BIGINT AS n, min(value) AS min, max(value) AS max, avg(value) AS mean,
               quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
        FROM l GROUP BY class, feature)
SELECT s.class, s.feature, s.n, s.min, s.max, s.mean, s.q1, s.median, s.q3,
       min(l.value) FILTER (WHERE l.value >= s.q1 - 1.5 * (s.q3 - s.q1)) AS whisker_low,
       max(l.value) FILTER (WHERE l.value <= s.q3 + 1.5 * (s.q3 - s.q1)) AS whisker_high
FROM s JOIN l ON l.class = s.class AND l.feature = s.feature
GROUP BY ALL
"""


def approx_class_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate per-class feature quartiles from mergeable sketches."""
    return P.approx_quartiles(_companies(spark, data_dir), FEATURES, "company_id")


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature minimum and maximum before and after min-max scaling."""
    return P.range_report(usable_companies(spark, data_dir), FEATURES)


FEATURE_RANGES_SQL = f"WITH u AS (SELECT * FROM companies WHERE {_USABLE}) " + " UNION ALL ".join(
    f"SELECT '{f}' AS feature, min({f}) AS min, max({f}) AS max, 0.0 AS scaled_min, "
    f"CASE WHEN max({f}) = min({f}) THEN 0.0 ELSE 1.0 END AS scaled_max FROM u" for f in _F
)


def minmax_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled feature vector and label of every usable company."""
    usable = usable_companies(spark, data_dir)
    return P.minmax_scale(usable, FEATURES).select("company_id", "features", "label", "year")


MINMAX_SCALED_FEATURES_SQL = f"""
WITH u AS (SELECT *, (status = 2)::INTEGER AS label FROM companies WHERE {_USABLE}),
rg AS (SELECT {", ".join(f"min({f}) AS lo_{f}, max({f}) AS hi_{f}" for f in _F)} FROM u)
SELECT company_id, [{", ".join(f"CASE WHEN hi_{f} = lo_{f} THEN 0.0 ELSE (u.{f} - lo_{f}) / (hi_{f} - lo_{f}) END" for f in _F)}] AS features,
       label, year FROM u, rg
"""


def _folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.stratified_folds(usable_companies(spark, data_dir).select("company_id", "label"), "company_id",
                              FOLDS, SEED)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four seeded folds that keep the class proportions."""
    return _folds(spark, data_dir).select("company_id", "label", "fold")


def rebalanced_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold, the training rows after down-sampling healthy companies."""
    return P.rebalanced_training(_folds(spark, data_dir), "company_id", FOLDS, RATIO, SEED)


def fold_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class sizes per fold for training, rebalanced training and test sets."""
    folds = _folds(spark, data_dir).cache()
    return P.fold_class_counts(folds, P.rebalanced_training(folds, "company_id", FOLDS, RATIO, SEED))


FOLD_CLASS_COUNTS_SQL = f"""
WITH c AS (SELECT (status = 2)::INTEGER AS label, count(*) AS total FROM companies WHERE {_USABLE} GROUP BY 1),
f AS (SELECT fold, label, total, (total // 4 + CASE WHEN fold < total % 4 THEN 1 ELSE 0 END) AS test
      FROM c, range(4) r(fold)),
t AS (SELECT fold, label, total - test AS train, test FROM f),
b AS (SELECT t.fold, t.label, CASE WHEN t.label = 1 THEN t.train
                                   ELSE least(t.train, 3 * (SELECT train FROM t p WHERE p.fold = t.fold AND p.label = 1)) END AS bal
      FROM t)
SELECT fold::INTEGER AS fold, 'train' AS set, label, train::BIGINT AS count FROM t
UNION ALL SELECT fold::INTEGER, 'train_balanced', label, bal::BIGINT FROM b
UNION ALL SELECT fold::INTEGER, 'test', label, test::BIGINT FROM t
"""

REPORT_CLASSIFIERS = ["lda", "logistic", "tree", "forest", "knn", "gaussian_nb", "svm", "boosted"]


def cross_validation_report(spark: SparkSession, data_dir: str, classifiers: list[str] | None = None,
                            parallel_fits: int = 6) -> DataFrame:
    """Four stratified folds x classifiers x (train, test): training sizes,
    confusion cells and ROC area.

    Features are scaled with the usable rows' range; each fold trains on its
    rebalanced training rows and is scored on these and on its test rows,
    which keep their natural balance.
    A fold whose training rows lack a class trains nothing: its rows count as
    healthy, at equal scores, and have no area.
    Each fit is a distributed job on cached inputs; several fits run at once.
    """
    usable = usable_companies(spark, data_dir)
    scaled = P.minmax_scale(usable, FEATURES).select("company_id", "features", "label").cache()
    folds = P.stratified_folds(scaled, "company_id", FOLDS, SEED).cache()
    balanced = P.rebalanced_training(folds.select("company_id", "label", "fold"), "company_id", FOLDS, RATIO, SEED)
    balanced = balanced.join(scaled.select("company_id", "features"), "company_id").cache()
    classes = balanced.groupBy("fold").agg(F.count_distinct("label").alias("n"))
    trainable = {row.fold for row in classes.where("n = 2").collect()}
    fold_of = folds.select("company_id", F.col("fold").alias("row_fold"))
    out = scratch_dir(spark, "cross_validation_scores")

    def run(name: str, f: int) -> str:
        train = balanced.where(F.col("fold") == f).select("company_id", "features", "label")
        test = folds.where(F.col("fold") == f).select("company_id", "features", "label")
        both = train.unionByName(test)
        if f in trainable:
            preds = C.CLASSIFIERS[name](train, both)
        else:
            preds = both.select("company_id", "label", F.lit(0).alias("prediction"), F.lit(None).cast("double").alias("score"))
        preds = preds.join(fold_of, "company_id")
        preds.select(
            F.lit(name).alias("classifier"), F.lit(f).alias("fold"),
            F.when(F.col("row_fold") == f, "test").otherwise("train").alias("set"),
            "label", "prediction", "score").write.parquet(f"{out}/{name}-{f}")
        return f"{out}/{name}-{f}"

    # The fits are independent; submitting them from a few threads lets
    # Spark run their jobs side by side instead of idling between them. The
    # last classifiers take longest, so they start first.
    grid = [(name, f) for name in reversed(classifiers or REPORT_CLASSIFIERS) for f in range(FOLDS)]
    with ThreadPoolExecutor(max_workers=parallel_fits) as pool:
        scored = list(pool.map(lambda nf: run(*nf), grid))
    # One scan packs the many small files of all fits into few partitions.
    allp = spark.read.parquet(*scored)
    by = ["classifier", "fold", "set"]
    counts = M.confusion_counts(allp, by)
    auc = M.roc_auc(allp.where(F.col("score").isNotNull()), by)
    sizes = balanced.groupBy("fold").agg(F.count(F.lit(1)).alias("train_size"),
                                         F.sum("label").alias("train_bankrupt"))
    return (
        counts.join(auc, by, "left").join(sizes, "fold", "left").na.fill(0, ["train_size", "train_bankrupt"])
        .select("classifier", F.col("fold").cast("int"), "set", (F.col("set") == "train").alias("balanced"),
                F.col("train_size").cast("long"), F.col("train_bankrupt").cast("long"),
                "tp", "tn", "fp", "fn", "auc")
    )


def rounded_areas(report: DataFrame) -> DataFrame:
    """The report with its ROC areas rounded half-even to 2 decimals."""
    return report.withColumn("auc", F.bround("auc", 2))


def bankruptcy_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole classification job: 64-row cross-validation report with ROC
    areas rounded half-even to 2 decimals, also written as CSV."""
    report = cut_lineage(rounded_areas(cross_validation_report(spark, data_dir)))
    csv_sink(report, f"{scratch_dir(spark, 'cross_validation')}/report")
    return report


# Names of the classifiers in the ranking.
SHORT_NAMES = {"lda": "LDA", "logistic": "LR", "tree": "Ctree", "forest": "RF", "knn": "kNN", "gaussian_nb": "NB",
               "svm": "SVM", "boosted": "GB"}


def rank_classifiers(report: DataFrame) -> DataFrame:
    """Rank the classifiers of a cross-validation report by their mean ROC area
    on unseen rows, ties by name; folds without an area are left out."""
    rows = F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")
    figures = [f(F.when(F.col("set") == part, value)).alias(f"{part}_{name}")
               for name, f, value in (("rows", F.sum, rows), ("auc", F.avg, F.col("auc"))) for part in ("train", "test")]
    by_score = Window.orderBy(F.col("test_auc").desc_nulls_last(), "classifier")
    return report.groupBy("classifier").agg(*figures).withColumn("rank", F.row_number().over(by_score)).select(
        "rank", "classifier", "train_rows", "test_rows", "train_auc", "test_auc")


def classifier_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole model-choice job: cross-validate eight classifiers, write the
    report as CSV and rank them by how well they separate unseen companies."""
    names = F.create_map(*[F.lit(x) for pair in SHORT_NAMES.items() for x in pair])
    report = cut_lineage(cross_validation_report(spark, data_dir).withColumn("classifier", names[F.col("classifier")]))
    csv_sink(report, f"{scratch_dir(spark, 'classifier_ranking')}/report")
    return rank_classifiers(report)
