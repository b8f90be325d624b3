"""Recurring revenue on made-up payments: a returning payer, an upgrade, a month without payers and no payments at all."""

import datetime as dt
from decimal import Decimal

from tidemark.operators import cohort, recurring
from tidemark.sources.tables import SCHEMAS

AS_OF = dt.date(2025, 1, 1)


def test_payer_who_leaves_and_returns(spark):
    # made-up payments for the test
    paid = [(1, dt.datetime(2024, 6, 20), 10), (2, dt.datetime(2024, 7, 20), 25), (3, dt.datetime(2024, 12, 5), None)]
    rows = [(n, 7, None if x is None else Decimal(x), at, "success", at) for n, at, x in paid]
    table = spark.createDataFrame(rows, "payment_id long, user_id long, amount decimal(18,2), paid_at timestamp_ntz, status string, updated_at timestamp_ntz")
    got = {r.month_start.month: r for r in recurring.revenue_movements(table, AS_OF).collect()}
    assert sorted(got) == [6, 7, 8, 9, 10, 11, 12]
    assert (got[6].new_revenue, got[7].expansion, got[8].closing_revenue, got[9].churned_revenue) == (10, 15, 25, 25)
    assert got[10].closing_payers == got[11].opening_payers == 0 and got[12].returning_payers == 1 and got[12].returning_revenue == 0
    for r in got.values():
        gains = r.new_revenue + r.returning_revenue + r.expansion
        assert r.opening_revenue + gains - r.contraction - r.churned_revenue == r.closing_revenue


def test_no_payments(spark):
    empty = spark.createDataFrame([], SCHEMAS["payments"])
    for job in (recurring.revenue_movements, recurring.failed_payment_recovery, cohort.cohort_revenue):
        assert job(empty, AS_OF).count() == 0
