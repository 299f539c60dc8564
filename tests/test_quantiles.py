import math
import random

import numpy as np
import pytest

from tillhouse.operators import quantiles
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.sources.scratch import materialize

FRACTIONS = {"least": 0.0, "q1": 0.25, "median": 0.5, "high": 0.9, "greatest": 1.0}


@pytest.mark.parametrize("crowded", [False, True])
def test_quantiles_match_numpy_on_edge_case_distributions(
    spark, any_size, monkeypatch, crowded
):
    if crowded:
        monkeypatch.setattr(quantiles, "MAX_CELL_ROWS", 10)
    rng = random.Random(3)
    groups = {
        "one": [7.0],
        "two": [1.0, 1000.0],
        "constant": [2.5] * 50,
        "around zero": [-0.0, 0.0, 5e-324, -5e-324, 1e-300, -1.0, 1.0, 0.0],
        "extreme": [
            rng.choice((-1, 1)) * 10 ** rng.uniform(-300, 300) for _ in range(500)
        ],
        "neighbours": [1000 + step * math.ulp(1000.0) for step in range(501)],
        "hot value": [9.99] * 700 + [rng.uniform(0, 20) for _ in range(1400)],
        None: [round(rng.lognormvariate(8, 1), 2) for _ in range(2000)],
    }
    records = [(name, value) for name, values in groups.items() for value in values]
    records += [("two", None), ("two", math.nan), ("no value", None)]
    df = materialize(
        spark.createDataFrame(records, "name string, amount double"), "amounts"
    )
    quantiles_df = exact_quantiles(df, "amount", FRACTIONS, ["name"])
    actual = {row[0]: row[1:] for row in quantiles_df.collect()}
    assert set(actual) == set(groups)
    for name, values in groups.items():
        assert actual[name] == pytest.approx(
            np.quantile(values, list(FRACTIONS.values())), 1e-9, 0
        )
    assert actual["neighbours"][2] == groups["neighbours"][250]


def test_quantiles_handle_ungrouped_and_empty_input(spark, any_size):
    df = spark.range(1, 101)
    assert exact_quantiles(df, "id", {"median": 0.5}).collect() == [(50.5,)]
    assert exact_quantiles(df.limit(0), "id", {"median": 0.5}).collect() == []


def test_quantiles_handle_infinite_values(spark, any_size):
    df = spark.createDataFrame([(-math.inf,), (1.0,), (math.inf,)], "x double")
    df = materialize(df, "extremes")
    assert exact_quantiles(df, "x", {"low": 0, "mid": 0.5}).first() == (-math.inf, 1.0)
