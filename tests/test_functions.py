"""Tests that compare column expressions with expected values computed in plain Python."""

from __future__ import annotations

from datetime import date
from decimal import Decimal, localcontext

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, sign

from claimcast.functions.amounts import EXPOSURE, exact_product, sign_of_total
from claimcast.functions.text import parse_date, parse_number
from tests.builders import make_df

MAX_UNITS = 10**18 - 1
UNITS = st.integers(-MAX_UNITS, MAX_UNITS) | st.integers(-(2**25), 2**25)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(UNITS, max_size=8), min_size=15, max_size=15))
@example([[MAX_UNITS] * 40, [-MAX_UNITS] * 40, []])
@example([[2**24, -1], [1, -(2**24)], [2**23, 2**23, -(2**24)]])
def test_fixed_point_totals_are_exact(spark, groups):
    rows = [(index, None) for index in range(len(groups))]
    rows += [
        (index, Decimal(n).scaleb(-9))
        for index, group in enumerate(groups)
        for n in group
    ]
    units = EXPOSURE.units("amount")
    rate = Decimal("1234.57")
    totals = (
        make_df(spark, "id int, amount decimal(18,9)", rows)
        .groupBy("id")
        .agg(
            EXPOSURE.total(units).alias("total"),
            sign(sign_of_total(units)).alias("sign"),
        )
        .withColumn(
            "priced", exact_product(lit(rate).cast("decimal(18,2)"), col("total"))
        )
    )
    with localcontext(prec=60):
        for row in totals.collect():
            exact_total = Decimal(sum(groups[row.id])).scaleb(-9)
            expected = (
                (exact_total, exact_total * rate) if groups[row.id] else (None, None)
            )
            assert (row.total, row.priced) == expected
            assert row.sign == exact_total.compare(0)


def parse_texts(spark, parser, texts):
    df = make_df(spark, "text string", [(text,) for text in texts])
    return dict(df.select("text", parser("text")).collect())


def test_parse_date_accepts_only_iso_and_us_formats(spark):
    valid = {
        " 2021-04-15 ": date(2021, 4, 15),
        "4/1/2021": date(2021, 4, 1),
        "02/29/2020": date(2020, 2, 29),
    }
    invalid = [
        "2021-4-1",
        "2/29/2021",
        "13/1/2021",
        "4/1/21",
        "2021-04-01\n",
        "\t4/1/2021",
        "2021",
        "",
    ]
    assert parse_texts(spark, parse_date, [*valid, *invalid]) == {
        **valid,
        **dict.fromkeys(invalid),
    }


def test_parse_number_accepts_only_plain_decimal_notation(spark):
    valid = {" 12 ": 12, "-0.50": -0.5, "007": 7}
    invalid = [
        "NaN",
        "Infinity",
        "1e3",
        "1,200",
        "+1",
        ".5",
        "5.",
        "1d",
        "1\n",
        "١٢",
        "",
        None,
    ]
    assert parse_texts(spark, parse_number, [*valid, *invalid]) == {
        **valid,
        **dict.fromkeys(invalid),
    }
