import random
from decimal import Decimal

import pytest

from crossfoot.functions.amounts import (
    MONEY_TYPE,
    TOTAL_TYPE,
    RoundingMode,
    comparable_product,
    round_amount,
    whole_millions,
)
from tests.support import evaluate_expression

FRACTIONS = [Decimal(text) for text in ("2.5", "3.5", "-2.5", "-2.7", "2.4999", "0")]
EXPECTED_BY_ROUNDING_MODE = {
    RoundingMode.HALF_AWAY: [3, 4, -3, -3, 2, 0],
    RoundingMode.HALF_EVEN: [2, 4, -2, -3, 2, 0],
    RoundingMode.TRUNCATE: [2, 3, -2, -2, 2, 0],
}


@pytest.mark.parametrize("mode", RoundingMode)
def test_rounding_modes(spark, mode):
    assert (
        evaluate_expression(
            spark, lambda amount: round_amount(amount, mode), FRACTIONS, MONEY_TYPE
        )
        == EXPECTED_BY_ROUNDING_MODE[mode]
    )
    rials = [fraction * 1_000_000 for fraction in FRACTIONS]
    assert (
        evaluate_expression(
            spark, lambda amount: whole_millions(amount, mode), rials, TOTAL_TYPE
        )
        == EXPECTED_BY_ROUNDING_MODE[mode]
    )


def test_whole_millions_avoids_double_rounding(spark):
    assert evaluate_expression(
        spark, whole_millions, [Decimal("2499999.9999"), None], TOTAL_TYPE
    ) == [2, None]


def test_products_compare_exactly_beyond_38_digits(spark):
    randrange = random.Random(3).randrange
    cases = []
    for digits in (1, 4, 9, 12, 16) * 10:
        a, b, c, d = (randrange(1, 10**digits) for _ in range(4))
        cases += [(a * b, c * d, a * c, b * d + delta) for delta in (-1, 0, 1)]
    rows = [[Decimal(f"{unscaled}E-4") for unscaled in case] for case in cases]
    df = spark.createDataFrame(
        rows, ", ".join(f"{name} {TOTAL_TYPE}" for name in "wxyz")
    )
    comparison_df = df.select(
        comparable_product(df.w, df.x) > comparable_product(df.y, df.z)
    )
    assert [row[0] for row in comparison_df.collect()] == [
        w * x > y * z for w, x, y, z in cases
    ]
