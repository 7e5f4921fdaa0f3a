"""Classifiers, metrics, folds and quantiles against NumPy and counting rules."""

import math

import numpy as np
import pytest

from tessera.jobs import bankruptcy as B
from tessera.operators.ml.prepare import values_at_ranks


@pytest.fixture(scope="module")
def split(spark, sf_dir):
    train, score = B.train_and_score(spark, sf_dir)
    tr = train.toPandas()
    sc = score.toPandas()
    return train, score, np.stack(tr.features), tr.label.to_numpy(), sc


def _auc(labels, scores):
    pos = scores[labels == 1]
    neg = scores[labels == 0]
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return wins / (len(pos) * len(neg))


def test_confusion_and_metrics_agree(spark, sf_dir):
    c = B.confusion_counts(spark, sf_dir).collect()[0]
    m = B.binary_metrics(spark, sf_dir).collect()[0]
    n = c.tp + c.tn + c.fp + c.fn
    assert c.tp_share == pytest.approx(c.tp / n)
    assert m.accuracy == pytest.approx((c.tp + c.tn) / n)
    prec = c.tp / (c.tp + c.fp) if c.tp + c.fp else 0.0
    rec = c.tp / (c.tp + c.fn) if c.tp + c.fn else 0.0
    assert m.precision == pytest.approx(prec) and m.recall == pytest.approx(rec)


def test_folds_follow_the_size_rule_and_rebalancing(spark, sf_dir):
    folds = B.stratified_folds(spark, sf_dir).toPandas()
    for label, grp in folds.groupby("label"):
        c = len(grp)
        sizes = grp.fold.value_counts().reindex(range(4), fill_value=0)
        assert list(sizes) == [c // 4 + (1 if f < c % 4 else 0) for f in range(4)]
    again = B.stratified_folds(spark, sf_dir).toPandas()
    assert folds.sort_values("company_id").fold.tolist() == again.sort_values("company_id").fold.tolist()
    bal = B.rebalanced_training(spark, sf_dir).toPandas()
    fold_of = dict(zip(folds.company_id, folds.fold))
    for f, grp in bal.groupby("fold"):
        assert all(fold_of[i] != f for i in grp.company_id)
        train = folds[folds.fold != f]
        b, h = (train.label == 1).sum(), (train.label == 0).sum()
        assert (grp.label == 1).sum() == b
        assert (grp.label == 0).sum() == (3 * b if h > 3 * b else h)
        assert grp.company_id.is_unique


def test_approx_quartiles_are_values_within_one_percent_rank(spark, sf_dir):
    exact = B.class_feature_stats(spark, sf_dir).toPandas().set_index(["class", "feature"])
    approx = B.approx_class_feature_quartiles(spark, sf_dir).toPandas()
    import pyarrow.parquet as pq

    comp = pq.read_table(f"{sf_dir}/companies.parquet").to_pandas()
    names = {1: "Healthy", 2: "Bankrupt"}
    for r in approx.itertuples():
        status = [k for k, v in names.items() if v == r._1][0]
        vals = np.sort(comp.loc[comp.status == status, r.feature].dropna().to_numpy())
        assert r.n == len(vals) == exact.loc[(r._1, r.feature), "n"]
        for p, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right")
            assert hi > lo, "returned value must occur in the group"
            target = p * len(vals)
            assert lo - 0.01 * len(vals) <= target <= hi + 0.01 * len(vals)


def test_cross_validation_report_counts_are_consistent(spark, sf_dir):
    report = B.rounded_areas(B.cross_validation_report(spark, sf_dir, classifiers=["lda", "gaussian_nb"])).toPandas()
    assert len(report) == 2 * 4 * 2
    assert list(report.columns) == ["classifier", "fold", "set", "balanced", "train_size", "train_bankrupt",
                                    "tp", "tn", "fp", "fn", "auc"]
    folds = B.stratified_folds(spark, sf_dir).toPandas()
    pos = folds.groupby("fold").label.sum().to_dict()
    size = folds.groupby("fold").size().to_dict()
    for r in report.itertuples():
        in_set = size[r.fold] if r.set == "test" else r.train_size
        pos_set = pos[r.fold] if r.set == "test" else r.train_bankrupt
        assert r.balanced == (r.set == "train")
        assert r.tp + r.tn + r.fp + r.fn == in_set
        assert r.tp + r.fn == pos_set
        assert 0.0 <= r.auc <= 1.0 and round(r.auc, 2) == r.auc
    assert report.groupby(["classifier", "fold"]).train_size.nunique().max() == 1


def test_ranking_leaves_out_folds_without_an_area(spark):
    rows = [("a", "test", 1, 2, 3, 4, 0.5), ("a", "test", 1, 1, 1, 1, None), ("b", "test", 1, 1, 1, 1, 0.5),
            ("c", "test", 1, 1, 1, 1, None), ("d", "test", 1, 1, 1, 1, 0.75), ("d", "train", 2, 2, 2, 2, 1.0)]
    report = spark.createDataFrame(rows, "classifier string, set string, tp long, tn long, fp long, fn long, auc double")
    ranked = B.rank_classifiers(report).orderBy("rank").collect()
    assert [(r.classifier, r.test_rows, r.test_auc) for r in ranked] == [("d", 4, 0.75), ("a", 14, 0.5), ("b", 4, 0.5), ("c", 4, None)]
    assert ranked[0].train_rows == 8 and ranked[0].train_auc == 1.0


def test_values_at_ranks_equal_sorted_values(spark):
    """Ties, ranges without a wanted rank, and groups of one value."""
    rng = np.random.default_rng(5)
    groups = {"a": rng.integers(0, 40, 500) / 4, "b": rng.normal(size=301), "c": np.array([7.5])}
    values = spark.createDataFrame([(g, float(v)) for g, vs in groups.items() for v in vs], "g string, value double")
    bounds = spark.createDataFrame([("a", [1.0, 1.0, 5.0]), ("b", [-0.5, 0.0, 0.5]), ("c", [7.5])], "g string, bounds array<double>")
    ranks = [(g, r) for g, vs in groups.items() for r in {1, (len(vs) + 1) // 2, len(vs)}]
    got = values_at_ranks(values, ["g"], bounds, spark.createDataFrame(ranks, "g string, rank long")).collect()
    assert {(r.g, r["rank"]): r.value for r in got} == {(g, r): np.sort(groups[g])[r - 1] for g, r in ranks}
    assert len(got) == len(ranks)
