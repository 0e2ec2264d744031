"""Model operators and related rows, on rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.models import fit_linear_svm, fit_logistic
from quarry.operators.relational import filter_related


@pytest.fixture(scope="module")
def labelled(spark):
    rng = np.random.default_rng(3)
    x = np.round(rng.normal(size=(400, 3)), 1)
    yes = x @ [0.6, -0.3, 0.1] + rng.normal(size=400) > 0.2
    rows = [(*map(float, r), int(v), 1.5 if v else 0.75) for r, v in zip(x, yes)]
    return spark.createDataFrame([*rows, (None, 1.0, 1.0, 1, 1.0)], "a double, b double, c double, yes int, weight double")


@pytest.mark.parametrize("fit", [lambda df, c: fit_linear_svm(df, ["a", "b", "c"], "yes", "weight", c),
                                 lambda df, c: fit_logistic(df, ["a", "b", "c"], "yes", c)], ids=["svm", "logistic"])
def test_copies_of_all_rows_change_nothing(labelled, fit):
    once = fit(labelled, 1.0)
    copies = labelled.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(200)))).drop("copy")
    many = fit(copies, 1 / 200)
    assert np.allclose(once.coefficients, many.coefficients, rtol=1e-6) and abs(once.intercept - many.intercept) < 1e-6


def test_fit_that_does_not_converge_is_an_error(labelled):
    with pytest.raises(RuntimeError, match="did not converge"):
        fit_logistic(labelled, ["a", "b", "c"], "yes", max_steps=1)


def test_fits_need_rows(labelled):
    with pytest.raises(ValueError, match="no complete rows"):
        fit_logistic(labelled.limit(0), ["a", "b", "c"], "yes")


def test_related_rows_are_kept_once(spark):
    drugs = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (None, "d")], "id int, name string")
    dates = spark.createDataFrame([(1, 5), (1, 6), (2, 1), (None, 9)], "id int, day int")
    assert [r.name for r in filter_related(drugs, dates, ["id"]).orderBy("name").collect()] == ["a", "b"]
    assert [r.name for r in filter_related(drugs, dates, ["id"], F.col("day") > 4).collect()] == ["a"]
