import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import asc, col, shiftright

from mastmeter.operators.sequences import (
    last_per_group,
    top_per_group,
    with_previous,
    with_running_total,
)
from tests.support import assert_rows, make_df

_rng = random.Random(3)
POSITIONS = {
    "dense": list(range(-20, 90)),
    None: sorted(_rng.sample(range(-500, 500), 60)),
    "single": [7],
}


@pytest.fixture(scope="module")
def series(spark):
    return make_df(
        spark,
        "key string, n long",
        [(key, n) for key, positions in POSITIONS.items() for n in positions],
    )


@pytest.mark.parametrize("shifts", [[], [0], [2], [2, 5], [20]])
def test_previous_row_is_found_across_block_boundaries(series, shifts):
    lagged_df = with_previous(
        series, ["key"], ["n"], [shiftright("n", shift) for shift in shifts], ["n"]
    )
    expected = [
        (key, n, previous)
        for key, positions in POSITIONS.items()
        for n, previous in zip(positions, [None, *positions], strict=False)
    ]
    assert_rows(
        lagged_df.select("key", "n", col("previous.n").alias("before")), expected
    )


@pytest.mark.parametrize("shift", [0, 3, 20])
def test_running_total_accumulates_across_block_boundaries(series, shift):
    expected = [
        (key, n, total)
        for key, positions in POSITIONS.items()
        for n, total in zip(positions, accumulate(positions), strict=True)
    ]
    assert_rows(
        with_running_total(series, ["key"], "n", shiftright("n", shift), "n"), expected
    )


def test_first_and_last_rows_of_each_group(series):
    assert_rows(
        last_per_group(series, ["key"], ["n"]),
        [(key, positions[-1]) for key, positions in POSITIONS.items()],
    )
    first_two = [
        (key, n, rank)
        for key, positions in POSITIONS.items()
        for rank, n in enumerate(positions[:2], 1)
    ]
    assert_rows(top_per_group(series, ["key"], [asc("n")], 2), first_two)
