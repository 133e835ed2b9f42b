"""A borrower's outstanding debt on prior listings as of loan origination.

An instalment contributes to each measure over one interval of origination dates. It is added to a
running total at the start and subtracted at the end, avoiding a range join of loans to instalments.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.operators import timeline
from loanflow.operators.lookup import LookupTable
from loanflow.operators.timeline import History, attach_histories

DEBT_BURDEN_COLUMNS = (
    "open_listings",
    "open_principal",
    "arrears_instalments",
    "upcoming_listings",
    "upcoming_principal",
)
# Sum amounts as decimals so that repaid instalments cancel out without rounding error.
_MONEY_TYPE = "decimal(38, 15)"
_PRIOR_INSTALMENTS_WINDOW = """PARTITION BY listing_id, day_term ORDER BY order_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""


def with_debt_burden(
    loans: DataFrame, listings: DataFrame, repay_logs: DataFrame
) -> DataFrame:
    """Add ``DEBT_BURDEN_COLUMNS`` from instalments unpaid at the start of the origination date.

    Arrears were due before that date. Upcoming instalments are due between that date and the
    loan's due date, inclusive.
    """
    # The look-ahead window depends on ``day_term``, so include it in the timeline's partition key.
    partition_key = F.struct("user_id", "day_term")
    periods = loans.groupBy("user_id", "day_term").agg(
        F.min("auditing_date").alias("first_loan"),
        F.max("auditing_date").alias("last_loan"),
    )
    period = F.struct("day_term", "first_loan", "last_loan")
    period_lookup = LookupTable.of(
        periods.groupBy("user_id").agg(F.collect_list(period).alias("periods"))
    )
    prior_listings = (
        period_lookup.attach(listings, ["user_id"])
        .withColumn(
            "periods", F.expr("filter(periods, p -> auditing_date < p.last_loan)")
        )
        .filter("size(periods) > 0")
    )
    instalments = _build_instalment_schedule(prior_listings, repay_logs).select(
        "*", F.inline("periods")
    )
    instalments = instalments.filter("paid >= first_loan")
    daily_deltas = (
        _compute_debt_deltas(instalments)
        .groupBy("user_id", "day_term", "day")
        .agg(
            *(
                F.expr(f"sum(IF(measure = '{m}', change, NULL)) AS {m}")
                for m in DEBT_BURDEN_COLUMNS
            )
        )
        .select(partition_key.alias("user_id"), "day", *DEBT_BURDEN_COLUMNS)
    )
    running_totals = {
        name: timeline.total(name).cast(
            "double" if name.endswith("principal") else "bigint"
        )
        for name in DEBT_BURDEN_COLUMNS
    }
    enriched = attach_histories(
        loans.withColumn("user_id", partition_key),
        History.plain(daily_deltas, running_totals),
    )
    return enriched.withColumn("user_id", F.col("user_id.user_id"))


def _build_instalment_schedule(listings: DataFrame, repay_logs: DataFrame) -> DataFrame:
    """Return each scheduled instalment's ``amount``, ``due`` date and earliest ``paid`` date."""
    # Join before exploding listings into instalments to avoid shuffling the exploded rows.
    payments = (
        repay_logs.filter("order_id > 0")
        .repartition("listing_id")
        .groupBy("listing_id", "order_id")
        .agg(F.min("repay_date").alias("paid"))
        .groupBy("listing_id")
        .agg(
            F.expr("map_from_entries(collect_list(struct(order_id, paid))) AS payments")
        )
    )
    listings = listings.filter("term > 0").join(
        payments.hint("merge"), "listing_id", "left"
    )
    return listings.selectExpr(
        "*", "explode(sequence(1, term)) AS order_id"
    ).withColumns(
        {
            "amount": F.expr(f"cast(principal / term AS {_MONEY_TYPE})"),
            "due": F.add_months("auditing_date", "order_id"),
            "paid": F.expr("coalesce(payments[order_id], DATE '9999-12-31')"),
        }
    )


def _compute_debt_deltas(instalments: DataFrame) -> DataFrame:
    """Return deltas (``change``) per ``measure`` that apply to loans originated after ``day``.

    Only dates from ``first_loan`` through ``last_loan`` are queried, so earlier deltas are clamped
    to the day before ``first_loan`` and later ones are dropped.
    """
    intervals = instalments.selectExpr(
        "*",
        "greatest(auditing_date, date_sub(due, day_term + 1)) AS in_sight",
        "least(due, paid) AS out_of_sight",
    ).selectExpr(
        "*",
        # Trim overlap with earlier instalments to avoid double-counting a listing.
        f"greatest(auditing_date, max(paid) OVER ({_PRIOR_INSTALMENTS_WINDOW})) AS first_open",
        f"greatest(in_sight, max(out_of_sight) OVER ({_PRIOR_INSTALMENTS_WINDOW})) AS first_in_sight",
    )
    # (start, end, value): the value applies to loans originated in the interval (start, end].
    measures = {
        "open_listings": ("first_open", "paid", "1"),
        "open_principal": ("auditing_date", "paid", "amount"),
        "arrears_instalments": ("due", "paid", "1"),
        "upcoming_listings": ("first_in_sight", "out_of_sight", "1"),
        "upcoming_principal": ("in_sight", "out_of_sight", "amount"),
    }
    measure_structs = ", ".join(
        f"struct('{name}' AS measure, greatest({start}, date_sub(first_loan, 1)) AS after,"
        f" {end} AS through, cast({value} AS {_MONEY_TYPE}) AS value)"
        for name, (start, end, value) in measures.items()
    )
    return (
        intervals.selectExpr(
            "user_id", "day_term", "last_loan", f"inline(array({measure_structs}))"
        )
        .filter("after < through")
        .selectExpr("*", "stack(2, after, value, through, -value) AS (day, change)")
        .filter("day < last_loan")
    )
