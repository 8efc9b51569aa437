"""Category trends over a zero-filled month x category grid.

The grid spans every month that occurs anywhere in the input (a month with
no rows at all is skipped, so "previous month" can jump a gap) crossed with
every category that occurs.  Both axes are small, bounded sets: months of
the ledger's span and the fixed category labels.  A group's cells are folded
into one row and each category's months taken from it as one array, so no join
is needed and the ledger is read once.  The trend measures come from that array.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passbook.functions.stats import array_stddev, round_half_even
from passbook.session import checkpoint_root

PERSONAL = "PERSONAL"
CAT = "transaction_category"
MONTH = "month_year"


MONEY = "decimal(28,2)"
TOTAL = "decimal(38,2)"


def category_series(txns: DataFrame, by: Sequence[str] = (), materialize: bool = False) -> DataFrame:
    """One row per (group, category) with the category's whole grid row.

    ``_grid`` holds every month of the group in order, each with both side
    amounts (0 for an empty month).  Per side there are the exact total, the
    number of positive rows and whether the category is in that side's
    trends: the group has a positive row of the side outside PERSONAL and the
    category's total is not 0.

    The months of a category stay together in one array, so a task sorts and
    keeps only the cells that occur; the empty ones exist one row at a time.
    With ``materialize`` the cells (one row per group) are checkpointed to the
    shared checkpoint folder, so jobs that derive several trend tables scan
    and enrich the ledger once."""
    none = F.lit(0)
    cells = txns.groupBy(*by, MONTH, CAT).agg(
        F.coalesce(F.sum("debit"), none).cast(MONEY).alias("debit"),
        F.coalesce(F.sum("credit"), none).cast(MONEY).alias("credit"),
        F.count_if(F.col("debit") > 0).alias("n_debit"),
        F.count_if(F.col("credit") > 0).alias("n_credit"),
    )
    cell = F.struct(CAT, "n_debit", "n_credit", F.struct(MONTH, "debit", "credit").alias("cell"))
    groups = cells.groupBy(*by).agg(F.collect_list(cell).alias("_cells"))
    if materialize:
        checkpoint_root(txns.sparkSession)
        groups = groups.checkpoint(eager=True)

    def active(side: str) -> Column:
        return F.exists("_cells", lambda x: (x[CAT] != PERSONAL) & (x[f"n_{side}"] > 0))

    own = F.transform(
        F.array_sort(F.array_distinct(f"_cells.{CAT}")),
        lambda c: F.struct(c.alias(CAT), F.filter("_cells", lambda x: x[CAT].eqNullSafe(c)).alias("_own")),
    )
    series = groups.select(
        *by,
        "_cells",
        F.array_compact(F.array_distinct(f"_cells.cell.{MONTH}")).alias("_months"),
        active("debit").alias("_debit_active"),
        active("credit").alias("_credit_active"),
    ).select(*by, "_months", "_debit_active", "_credit_active", F.inline(own))

    zero = F.lit(0).cast(MONEY)
    empty = F.transform(
        F.array_except("_months", f"_own.cell.{MONTH}"),
        lambda m: F.struct(m.alias(MONTH), zero.alias("debit"), zero.alias("credit")),
    )

    def total(side: str) -> Column:
        return F.aggregate("_own", F.lit(0).cast(TOTAL), lambda t, x: (t + x["cell"][side]).cast(TOTAL))

    def rows(side: str) -> Column:
        return F.aggregate(f"_own.n_{side}", F.lit(0).cast("long"), lambda t, n: t + n)

    sides = ("debit", "credit")
    return series.select(
        *by,
        CAT,
        F.sort_array(F.concat("_own.cell", empty)).alias("_grid"),
        *[f"_{side}_active" for side in sides],
        *[total(side).alias(f"_{side}_total") for side in sides],
        *[rows(side).alias(f"_n_{side}") for side in sides],
    ).select(
        *by,
        CAT,
        "_grid",
        *[f"_{side}_total" for side in sides],
        *[f"_n_{side}" for side in sides],
        *[(F.col(f"_{side}_active") & (F.col(f"_{side}_total") != 0)).alias(f"_in_{side}") for side in sides],
    )


def category_month_grid(txns: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The grid as rows of (group, side, category, month, amount)."""
    rows = category_series(txns, by).select(*by, CAT, F.inline("_grid"))
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.col(side).alias("amount")) for side in ("debit", "credit")])
    return rows.select(*by, CAT, MONTH, F.inline(sides)).select(*by, "side", CAT, MONTH, "amount")


def _series(by: Sequence[str]) -> list[str]:
    return [*by, "side", CAT]


def with_growth(grid: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Month-over-month growth per series: amount / previous - 1 rounded to
    4 places half to even; 0 in the first month and after a 0."""
    w = Window.partitionBy(*_series(by)).orderBy(MONTH)
    amt = F.col("amount").cast("double")
    return grid.withColumn("growth", _growth(amt, F.lag(amt).over(w)))


def _growth(amt: Column, prev: Column) -> Column:
    return F.when(prev.isNull() | (prev == 0), F.lit(0.0)).otherwise(round_half_even(amt / prev - 1, 4))


def direction(last: Column, before: Column) -> Column:
    return (
        F.when(before.isNull(), F.lit("stable"))
        .when(last > before, F.lit("increasing"))
        .when(last < before, F.lit("decreasing"))
        .otherwise(F.lit("stable"))
    )


def _last(amounts: str, back: int = 0) -> Column:
    """The last entry of an array, or the one ``back`` places before it; null where there is none."""
    return F.get(amounts, F.size(amounts) - 1 - back)


def side_trends(series: DataFrame, side: str, by: Sequence[str] = ()) -> DataFrame:
    """The expense (debit) or income (credit) trend records from category_series."""
    total_name = "total_spent" if side == "debit" else "total_received"
    kind = "expense" if side == "debit" else "income"
    of_side = series.where(f"_in_{side}").select(
        *by,
        CAT,
        F.col(f"_grid.{MONTH}").alias("_months"),
        F.col(f"_grid.{side}").alias("_amounts"),
        F.col(f"_grid.{side}").cast("array<double>").alias("_doubles"),
        F.array_min(F.transform("_grid", lambda x: F.struct((-x[side]).alias("a"), x[MONTH].alias("m")))).alias("_peak"),
        F.array_min(F.transform("_grid", lambda x: F.struct(x[side].alias("a"), x[MONTH].alias("m")))).alias("_low"),
        F.col(f"_{side}_total").cast("double").alias("_total"),
    )
    n = F.size("_months")
    growth = F.transform("_doubles", lambda amt, i: _growth(amt, F.get("_doubles", i - 1)))
    recent = F.slice("_amounts", F.greatest(n - 2, F.lit(1)), F.lit(3))
    return of_side.select(
        *by,
        CAT,
        F.map_from_arrays("_months", "_doubles").alias("monthly_amounts"),
        (F.col("_total") / n).alias("average_monthly"),
        F.col("_peak.m").alias("peak_month"),
        (-F.col("_peak.a")).cast("double").alias("peak_amount"),
        F.col("_low.m").alias("lowest_month"),
        F.col("_low.a").cast("double").alias("lowest_amount"),
        direction(_last("_amounts"), _last("_amounts", 1)).alias("trend_direction"),
        array_stddev("_doubles").alias("volatility"),
        # Added up from the latest month back: the order decides the last digit of a double.
        (F.aggregate(F.reverse(growth), F.lit(0.0), lambda t, g: t + g) / n * 100).alias("growth_rate"),
        (
            F.aggregate(recent, F.lit(0).cast(TOTAL), lambda t, a: (t + a).cast(TOTAL)).cast("double")
            / F.least(n, F.lit(3))
        ).alias("recent_3_month_avg"),
        F.col("_total").alias(total_name),
        F.lit(kind).alias("transaction_type"),
    )


def trend_records(txns: DataFrame, side: str, by: Sequence[str] = ()) -> DataFrame:
    """The expense (debit) or income (credit) trend per category.

    Empty for a group without a positive row of that side outside PERSONAL.
    Otherwise every category of the grid whose total is not 0, PERSONAL
    included."""
    return side_trends(category_series(txns, by), side, by)


def expense_trends(txns: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return trend_records(txns, "debit", by)


def income_trends(txns: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return trend_records(txns, "credit", by)


def net_type(total: Column) -> Column:
    return (
        F.when(total > 0, F.lit("income_generating"))
        .when(total < 0, F.lit("expense_category"))
        .otherwise(F.lit("balanced"))
    )


def in_trends(series: DataFrame) -> DataFrame:
    """The categories in either trend, with their totals; a side outside its trend counts 0."""

    def total(side: str) -> Column:
        return F.when(F.col(f"_in_{side}"), F.col(f"_{side}_total").cast("double")).otherwise(F.lit(0.0))

    return series.where("_in_debit OR _in_credit").select(
        "*", total("debit").alias("total_spent"), total("credit").alias("total_received")
    )


def _known(by: Sequence[str]) -> Column:
    """Whether the group has all its keys."""
    return reduce(Column.__and__, [F.col(k).isNotNull() for k in by], F.lit(True))


def net_trends(txns: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per category in either trend: monthly income minus expense (a side
    outside its trend counts 0), total, mean, volatility and type."""
    return net_trends_from(category_series(txns, by), by)


def net_trends_from(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    def amount(x: Column, side: str) -> Column:
        return F.when(F.col(f"_in_{side}"), x[side]).otherwise(F.lit(0).cast(MONEY))

    nets = in_trends(series).where(_known(by)).select(
        *by,
        CAT,
        F.col(f"_grid.{MONTH}").alias("_months"),
        F.transform("_grid", lambda x: amount(x, "credit") - amount(x, "debit")).alias("_nets"),
        # The total is the trends' income total minus their expense total.
        (F.col("total_received") - F.col("total_spent")).alias("total_net"),
    )
    doubles = F.col("_nets").cast("array<double>")
    total = F.aggregate("_nets", F.lit(0).cast(TOTAL), lambda t, x: (t + x).cast(TOTAL))
    return nets.select(
        *by,
        CAT,
        F.map_from_arrays("_months", doubles).alias("monthly_net"),
        "total_net",
        (total.cast("double") / F.size("_months")).alias("average_monthly_net"),
        array_stddev(doubles).alias("net_volatility"),
        net_type(F.col("total_net")).alias("net_category_type"),
    )


def category_summary(txns: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per category in either trend: both totals, net, counts of positive
    debit and credit rows outside PERSONAL, directions and main activity."""
    return category_summary_from(category_series(txns, by), by)


def category_summary_from(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    def count(side: str) -> Column:
        """0 for PERSONAL; unknown for a group without its keys."""
        return F.when(F.col(CAT) == PERSONAL, F.lit(0)).when(_known(by), F.col(f"_n_{side}")).cast("long")

    def trend(side: str) -> Column:
        amounts = f"_grid.{side}"
        return F.when(F.col(f"_in_{side}"), direction(_last(amounts), _last(amounts, 1))).otherwise(F.lit("N/A"))

    net = F.col("total_received") - F.col("total_spent")
    j = in_trends(series).select(
        *by,
        CAT,
        F.col("total_spent").alias("total_expense_amount"),
        F.col("total_received").alias("total_income_amount"),
        net.alias("net_amount"),
        net_type(net).alias("category_type"),
        count("debit").alias("expense_transaction_count"),
        count("credit").alias("income_transaction_count"),
        trend("debit").alias("expense_trend_direction"),
        trend("credit").alias("income_trend_direction"),
    )
    e, i = F.col("expense_transaction_count"), F.col("income_transaction_count")
    return j.select(
        *by,
        CAT,
        "total_expense_amount",
        "total_income_amount",
        "net_amount",
        "category_type",
        "expense_transaction_count",
        "income_transaction_count",
        (e + i).alias("total_transaction_count"),
        (e > 0).alias("has_expense"),
        (i > 0).alias("has_income"),
        "expense_trend_direction",
        "income_trend_direction",
        F.when(i > e, F.lit("income")).when(e > 0, F.lit("expense")).otherwise(F.lit("inactive")).alias(
            "primary_activity"
        ),
    )


def financial_overview(txns: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Income, expense, net, savings rate, ratio and health from the trends."""
    return financial_overview_from(category_series(txns, by), by)


def financial_overview_from(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    keys = list(by)
    agg = in_trends(series).groupBy(*keys).agg(
        F.sum("total_received").alias("_inc"),
        F.sum("total_spent").alias("_exp"),
        F.count_if("_in_credit").alias("income_categories_count"),
        F.count_if("_in_debit").alias("expense_categories_count"),
    )
    inc = F.coalesce(F.col("_inc"), F.lit(0.0))
    exp = F.coalesce(F.col("_exp"), F.lit(0.0))
    return agg.select(
        *keys,
        inc.alias("total_income"),
        exp.alias("total_expense"),
        (inc - exp).alias("net_balance"),
        F.col("income_categories_count").cast("long").alias("income_categories_count"),
        F.col("expense_categories_count").cast("long").alias("expense_categories_count"),
        F.when(inc > 0, (inc - exp) / inc * 100).otherwise(F.lit(0.0)).alias("savings_rate"),
        F.when(exp > 0, inc / exp).otherwise(F.lit(0.0)).alias("income_vs_expense_ratio"),
        F.when(inc > exp, F.lit("positive"))
        .when(inc < exp, F.lit("negative"))
        .otherwise(F.lit("balanced"))
        .alias("overall_financial_health"),
    )


def top_categories(txns: DataFrame, k: int = 3, by: Sequence[str] = ()) -> DataFrame:
    """The k largest income and expense categories per group (ties by name)."""
    return top_categories_from(category_series(txns, by), k, by)


def top_categories_from(series: DataFrame, k: int = 3, by: Sequence[str] = ()) -> DataFrame:
    both = F.array(
        F.struct(F.lit("expense").alias("side"), F.col("_in_debit").alias("_in"), F.col("total_spent").alias("total")),
        F.struct(F.lit("income").alias("side"), F.col("_in_credit").alias("_in"), F.col("total_received").alias("total")),
    )
    sides = in_trends(series).select(*by, CAT, F.inline(both)).where("_in")
    w = Window.partitionBy(*by, "side").orderBy(F.desc("total"), CAT)
    return (
        sides.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(*by, "side", "rank", CAT, "total")
    )


def threshold_trend(grid: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Over each series' last three grid months: 'increasing' when the last
    exceeds 1.1 x the first, 'decreasing' below 0.9 x, else 'stable'."""
    w = Window.partitionBy(*_series(by)).orderBy(F.desc(MONTH))
    last3 = grid.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 3)
    agg = last3.groupBy(*_series(by)).agg(
        F.max_by(F.col("amount").cast("double"), MONTH).alias("_last"),
        F.min_by(F.col("amount").cast("double"), MONTH).alias("_first"),
    )
    trend = (
        F.when(F.col("_last") > F.col("_first") * 1.1, F.lit("increasing"))
        .when(F.col("_last") < F.col("_first") * 0.9, F.lit("decreasing"))
        .otherwise(F.lit("stable"))
    )
    return agg.select(*_series(by), trend.alias("trend"))


def last_two_direction(grid: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Last grid month against the one before, per series."""
    w = Window.partitionBy(*_series(by)).orderBy(F.desc(MONTH))
    g = grid.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 2)
    agg = g.groupBy(*_series(by)).agg(
        F.max(F.when(F.col("_r") == 1, F.col("amount"))).alias("_last"),
        F.max(F.when(F.col("_r") == 2, F.col("amount"))).alias("_before"),
    )
    return agg.select(*_series(by), direction(F.col("_last"), F.col("_before")).alias("trend_direction"))
