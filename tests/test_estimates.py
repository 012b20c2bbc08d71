"""Check that the approximate jobs stay within their documented error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

from duebook.operators import payment_controls
from duebook.plans import portfolio
from duebook.plans.definitions import load_sql_definitions
from tests.support import configured, make_raw_df, collect_rows, run_sql


def test_debt_percentiles_are_observed_values_within_rank_error(spark, sample_dir):
    debts_by_group = {}
    for row in run_sql(
        load_sql_definitions()["contract_debt_report"], sample_dir
    ).to_pylist():
        for group in (("total", None), ("proyecto", row["proyecto"])):
            if row["deuda_pendiente"] > 0:
                debts_by_group.setdefault(group, []).append(
                    float(row["deuda_pendiente"])
                )
    percentiles = collect_rows(portfolio.approx_debt_quantiles(spark, sample_dir))
    assert len(percentiles) == 6 * len(debts_by_group)
    for scope, project, percentile, count, debt in percentiles:
        debts = sorted(debts_by_group[scope, project])
        ranks = range(bisect_left(debts, debt) + 1, bisect_right(debts, debt) + 1)
        assert count == len(debts)
        assert any(
            abs(rank - count * percentile / 100) <= count / 200 + 1 for rank in ranks
        )


def test_finds_frequent_values_whether_contiguous_or_shuffled(spark):
    shuffled_values = [
        *map(str, range(40_000)),
        *["common"] * 15_000,
        *[""] * 120,
        *[None] * 4_700,
    ]
    random.Random(6).shuffle(shuffled_values)
    values = [*shuffled_values, *["bunched"] * 121, *["too rare"] * 59]
    payments_df = make_raw_df(
        spark, "pagos", [{"referencia": value} for value in values]
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2_500}):
        frequent_values = collect_rows(
            payment_controls.find_frequent_values(payments_df)
        )
    assert [value for _, value, _, _ in frequent_values] == ["", "bunched", "common"]
    exact_counts = Counter(values)
    for field, value, estimate, total in frequent_values:
        assert (field, total) == ("referencia", 60_000)
        assert 0 <= exact_counts[value] - estimate <= 60
