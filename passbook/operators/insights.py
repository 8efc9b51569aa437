"""Questions that account holders ask of their own ledger: are statements
missing or misread, what do fixed costs come to, where does the money go.

Every function takes the ledger with each statement line once
(``operators.ledger.latest_per_line``), so a repeated load changes nothing.
Sums are exact decimals, and groups are added up per month or account before
they are folded further, so a very busy account or word is no burden.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passbook.config import Settings
from passbook.operators import enrich as E
from passbook.operators.merchants import merchant_transactions

MONEY_SUM = "decimal(28,2)"


def _month_number(date: Column) -> Column:
    """Months since year 0, so neighbouring months differ by one across years."""
    return F.year(date) * 12 + F.month(date) - 1


def _month_text(number: Column) -> Column:
    return F.format_string("%04d-%02d", F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"))


def _sum_where(condition: Column, amount: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0)).cast(MONEY_SUM)


def missing_months(txns: DataFrame) -> DataFrame:
    """The runs of months without any record that lie between an account's
    covered months at one bank."""
    holder = ["account_id", "bank_name"]
    covered = txns.select(*holder, _month_number(F.col("date")).alias("month")).distinct()
    before = F.lag("month").over(Window.partitionBy(*holder).orderBy("month"))
    gaps = covered.withColumn("before", before).where("month - before > 1")
    return gaps.select(
        *holder,
        _month_text(F.col("before") + 1).alias("first_missing"),
        _month_text(F.col("month") - 1).alias("last_missing"),
        (F.col("month") - F.col("before") - 1).cast("long").alias("missing_months"),
    )


def reconcile_balances(lines: DataFrame) -> DataFrame:
    """Per statement: how often a line's balance does not follow from the line
    before it, and what the statement as a whole is off by.

    Breaks can cancel out, so a statement with breaks may still add up."""
    previous = F.lag("balance").over(Window.partitionBy("document_id").orderBy("row_no"))
    chained = lines.withColumn("broken", F.coalesce(F.col("balance") != previous - F.col("debit") + F.col("credit"), F.lit(False)))
    opening = F.col("balance") + F.col("debit") - F.col("credit")
    per_statement = chained.groupBy("document_id").agg(
        F.min_by("account_id", "row_no").alias("account_id"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if("broken").alias("breaks"),
        F.min(F.when(F.col("broken"), F.col("row_no"))).alias("first_break_row_no"),
        F.min_by(opening, "row_no").cast("decimal(20,2)").alias("opening_balance"),
        F.max_by("balance", "row_no").alias("closing_balance"),
        (F.sum("credit") - F.sum("debit")).alias("moved"),
    )
    off = F.col("closing_balance") - F.col("opening_balance") - F.col("moved")
    return per_statement.withColumn("difference", off.cast(MONEY_SUM)).drop("moved")


def recurring_costs(lines: DataFrame, settings: Settings) -> DataFrame:
    """Per account and configured recurring payment: what it costs in total and
    per month.  A line counts for the first keyword that its narration contains."""
    u = F.upper("description")
    keyword = F.lit(None).cast("string")
    for k in reversed(settings.keywords("RECURRING_PAYMENTS")):
        keyword = F.when(u.contains(F.lit(k)), F.lit(k)).otherwise(keyword)
    paid = lines.where("debit > 0").select("account_id", keyword.alias("keyword"), "date", "debit").where("keyword IS NOT NULL")
    monthly = paid.groupBy("account_id", "keyword", _month_number(F.col("date")).alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("debit").alias("paid"), F.min("date").alias("first"), F.max("date").alias("last")
    )
    return monthly.groupBy("account_id", "keyword").agg(
        F.sum("n").alias("payments"),
        F.sum("paid").cast(MONEY_SUM).alias("total_paid"),
        F.count(F.lit(1)).alias("months_paid"),
        (F.sum("paid").cast("double") / F.count(F.lit(1))).alias("average_monthly"),
        F.min("first").alias("first_paid"),
        F.max("last").alias("last_paid"),
    )


def real_income(lines: DataFrame, settings: Settings) -> DataFrame:
    """Per account and month: salary, interest and dividends apart from other
    money received, what was spent, and the savings rate on real income."""
    u = F.upper("description")
    earned = E.category(u, settings).isin("SALARY", "INTEREST_INCOME") | u.contains("DIVIDEND")
    credit, debit = F.col("credit"), F.col("debit")
    monthly = lines.withColumn("earned", earned).groupBy("account_id", F.date_format("date", "yyyy-MM").alias("month")).agg(
        _sum_where(F.col("earned") & (credit > 0), credit).alias("income"),
        _sum_where(~F.col("earned") & (credit > 0), credit).alias("transfers_in"),
        _sum_where(debit > 0, debit).alias("spent"),
    )
    income, spent = F.col("income").cast("double"), F.col("spent")
    rate = F.when(F.col("income") > 0, 100 * (F.col("income") - spent).cast("double") / income).otherwise(F.lit(0.0))
    return monthly.withColumn("savings_rate", rate)


def unlisted_recurring_payments(lines: DataFrame, settings: Settings, least: int = 3) -> DataFrame:
    """Runs of at least ``least`` months in which an account paid a payee exactly
    once a month, though no configured keyword marks the payments as recurring."""
    narrated = E.with_narration(lines.where("debit > 0"))
    u, p = F.col(E.U), F.col(E.P)
    payee = E.recipient_details(F.col("description"), u, p, settings)["recipient_name"]
    paid = narrated.where(~E.is_recurring(u, settings)).select(
        "account_id", payee.alias("payee"), _month_number(F.col("date")).alias("month"), "debit"
    )
    series = ["account_id", "payee"]
    regular = (
        paid.where("payee <> ''").groupBy(*series, "month").agg(F.count(F.lit(1)).alias("n"), F.max("debit").alias("debit")).where("n = 1")
    )
    # Neighbouring months rise in step with their number, so a run shares the difference.
    run = F.col("month") - F.row_number().over(Window.partitionBy(*series).orderBy("month"))
    found = regular.withColumn("run", run).groupBy(*series, "run").agg(
        F.min("month").alias("first"),
        F.max("month").alias("last"),
        F.count(F.lit(1)).alias("months"),
        F.sum("debit").cast(MONEY_SUM).alias("total_paid"),
        F.min("debit").alias("smallest_payment"),
        F.max("debit").alias("largest_payment"),
    )
    return found.where(F.col("months") >= least).select(
        *series,
        _month_text(F.col("first")).alias("first_month"),
        _month_text(F.col("last")).alias("last_month"),
        "months",
        "total_paid",
        "smallest_payment",
        "largest_payment",
    )


def keyword_candidates(lines: DataFrame, settings: Settings) -> DataFrame:
    """Words of at least three letters that occur in uncategorised payments and in
    no categorised line, with the spending they stand for."""
    u = F.upper("description")
    words = F.explode(F.array_distinct(F.regexp_extract_all(u, F.lit(r"[\p{L}\p{M}]{3,}"), 0))).alias("word")
    said = lines.select("account_id", "debit", (E.category(u, settings) == E.OTHER).alias("other"), words)
    counts = F.col("other") & (F.col("debit") > 0)
    per_account = said.groupBy("word", "account_id").agg(
        F.count_if(counts).alias("payments"), F.sum(F.when(counts, F.col("debit"))).alias("total_debit"), F.count_if(~F.col("other")).alias("taken")
    )
    per_word = per_account.groupBy("word").agg(
        F.sum("payments").alias("payments"),
        F.count_if(F.col("payments") > 0).alias("accounts"),
        F.sum("total_debit").cast(MONEY_SUM).alias("total_debit"),
        F.sum("taken").alias("taken"),
    )
    return per_word.where("payments > 0 AND taken = 0").drop("taken")


_WORD = r"[\p{L}\p{Nd}]"


def _mentions(others: DataFrame, merchants: DataFrame) -> DataFrame:
    """The longest of ``merchants`` that each narration contains as whole words.

    A merchant is looked up by its text from first to last word, which a
    narration holds as a run of its own words; so this is a join by key.  Names
    without any letter or digit are never found.
    """
    upper = F.upper("merchant_name")
    core = F.regexp_extract(upper, rf"(?s){_WORD}(?:.*{_WORD})?", 0)
    names = merchants.select("merchant_name", upper.alias("name"), core.alias("core")).where("core <> ''")
    longest = names.agg(F.max(F.size(F.regexp_extract_all("core", F.lit(rf"{_WORD}+"), 0)))).scalar()

    # Words and what parts them take turns, so a run of n words spans 2 n - 1 pieces.
    pieces = F.regexp_extract_all(F.upper("description"), F.lit(rf"{_WORD}+|[^\p{{L}}\p{{Nd}}]+"), 0)
    starts = F.filter(F.sequence(F.lit(1), F.size("pieces")), lambda i: F.regexp_like(F.get("pieces", i - 1), F.lit(f"^{_WORD}")))

    def runs_from(i: Column) -> Column:
        left = F.floor((F.size("pieces") - i) / 2).cast("int") + 1
        return F.transform(F.sequence(F.lit(1), F.least("longest", left)), lambda n: F.array_join(F.slice("pieces", i, 2 * n - 1), ""))

    said = others.withColumn("pieces", pieces).where("size(pieces) > 0").withColumn("longest", longest).where("longest > 0")
    found = said.select("*", F.explode(F.array_distinct(F.flatten(F.transform(starts, runs_from)))).alias("core")).join(names, "core")
    whole = F.regexp_like(F.upper("description"), F.concat(F.lit(rf"(?<!{_WORD})\Q"), F.col("name"), F.lit(rf"\E(?!{_WORD})")))
    best = F.min(F.struct((-F.length("name")).alias("size"), F.col("merchant_name").alias("name")))["name"]
    return (
        found.where((F.col("name") == F.col("core")) | whole)
        .groupBy("document_id", "row_no", "account_id", "debit", "credit")
        .agg(best.alias("merchant_name"))
    )


def merchant_net_spending(lines: DataFrame, settings: Settings) -> DataFrame:
    """Per account and merchant: payments less refunds over all payment methods.

    UPI payments name their merchant.  Any other line, such as a card payment,
    belongs to the longest of those names that its narration contains, unless
    it goes to a person or is a salary."""
    narrated = E.with_narration(lines)
    u, p = F.col(E.U), F.col(E.P)
    columns = ["document_id", "row_no", "account_id", "debit", "credit", "description"]
    txns = narrated.select(*columns, E.recipient_details(F.col("description"), u, p, settings).alias("recipient_bank_details"))
    direct = merchant_transactions(txns).where("merchant_name <> ''")
    kind = F.coalesce(F.col("recipient_bank_details")["sendTo"], F.lit(""))
    others = txns.where(~kind.isin("MERCHANT", "PERSONAL") & ~F.upper("description").contains("SALARY") & ((F.col("debit") > 0) | (F.col("credit") > 0)))
    mentioned = _mentions(others.select(*columns), direct.select("merchant_name").distinct())
    amounts = ["account_id", "merchant_name", "debit", "credit"]
    debit, credit = F.col("debit"), F.col("credit")
    found = direct.select(*amounts).union(mentioned.select(*amounts)).where((debit > 0) | (credit > 0))
    return (
        found.groupBy("account_id", "merchant_name")
        .agg(
            F.count_if(debit > 0).alias("payments"),
            _sum_where(debit > 0, debit).alias("paid"),
            F.count_if(credit > 0).alias("refunds"),
            _sum_where(credit > 0, credit).alias("refunded"),
        )
        .withColumn("net_spent", (F.col("paid") - F.col("refunded")).cast("decimal(29,2)"))
    )
