"""Boosted trees on a grid, against hand-worked steps and a planted signal."""

import numpy as np
import pytest

from loadscope.models import boosting


@pytest.fixture(scope="module")
def steps(spark):
    rows = [(i, float(i // 4), 0.0, 1.0 if i < 4 else 5.0) for i in range(8)]
    return spark.createDataFrame(rows, "id int, x double, constant double, y double")


def _values(model, df):
    return [r.predicted for r in boosting.predict(model, df, ["id"]).orderBy("id").collect()]


def test_first_tree_enters_at_the_learning_rate(steps):
    model = boosting.fit_boosted_grid(steps, ["x", "constant"], "y", rounds=1, rate=0.1)
    assert np.allclose(_values(model, steps), [3 - 0.2] * 4 + [3 + 0.2] * 4)


def test_leaf_penalty_shrinks_leaves(steps):
    # Each leaf holds 4 rows with residual 2: 8 / (4 + 1) instead of 8 / 4.
    model = boosting.fit_boosted_grid(steps, ["x", "constant"], "y", rounds=1, rate=1.0, penalty=1.0)
    assert np.allclose(_values(model, steps), [3 - 1.6] * 4 + [3 + 1.6] * 4)


def test_learns_an_interaction_and_survives_saving(spark, tmp_path):
    rng = np.random.default_rng(3)
    x = rng.uniform(-2, 2, size=(2000, 2))
    y = np.where(x[:, 0] > 0, np.sin(2 * x[:, 1]), -1.0)
    df = spark.createDataFrame([(i, *map(float, r), float(t)) for i, (r, t) in enumerate(zip(x, y))], "id int, a double, b double, y double")
    model = boosting.fit_boosted_grid(df.where("id < 1500"), ["a", "b"], "y")
    test = df.where("id >= 1500")
    got = _values(model, test)
    assert 1 - np.mean((got - y[1500:]) ** 2) / np.var(y[1500:]) > 0.95
    boosting.save(model, str(tmp_path / "model"), spark)
    assert _values(boosting.load(str(tmp_path / "model"), spark), test) == got


def test_no_training_rows(steps):
    with pytest.raises(ValueError):
        boosting.fit_boosted_grid(steps.where("false"), ["x"], "y")
