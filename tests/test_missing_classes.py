"""The classifier ranking where folds lack a class."""

import pytest

from tessera.jobs import bankruptcy as B
from tessera.sources.tables import COMPANIES


@pytest.mark.parametrize("bankrupt", [0, 1])
def test_ranking_with_hardly_any_bankrupt_company(spark, tmp_path, monkeypatch, bankrupt):
    # Invented figures for 40 companies.
    monkeypatch.setattr(B, "SHORT_NAMES", {"lda": "LDA", "gaussian_nb": "NB"})
    monkeypatch.setattr(B, "REPORT_CLASSIFIERS", ["lda", "gaussian_nb"])
    kinds = {"double": lambda i: float(i % 7), "string": lambda i: "x", "int": lambda i: i, "bigint": lambda i: i, "boolean": lambda i: True}
    rows = []
    for i in range(40):
        row = {f.name: kinds[f.dataType.simpleString()](i) for f in COMPANIES}
        rows.append({**row, "status": 2 if i < bankrupt else 1, "year": 2006 + i % 4})
    spark.createDataFrame(rows, COMPANIES).write.parquet(str(tmp_path / "companies.parquet"))
    got = B.classifier_ranking(spark, str(tmp_path)).collect()
    assert [(r["rank"], r.classifier, r.test_rows, r.test_auc) for r in got] == [(1, "LDA", 40, None), (2, "NB", 40, None)]
