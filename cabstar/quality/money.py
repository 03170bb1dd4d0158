"""Revenue reconciliation checks for trip totals, refunds and tip amendments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.functions.numbers import is_finite, is_finite_positive, sum_if
from cabstar.functions.trips import all_not_null, is_valid, trip_count
from cabstar.schemas import AMOUNTS, CHARGES, PERIOD, PICKUP, ROUTE, TRIP
from cabstar.sources import extracts

# Makes an exact half cent round up. Much larger than the floating-point error of summing nine
# doubles, and much smaller than a cent.
_HALF_CENT_NUDGE = 1e-7


def total_gaps(trips: DataFrame) -> DataFrame:
    """Count totals equal to, above and below the sum of their charges, per month and vendor.

    Differences are rounded to the nearest cent. Null charges count as 0. Rows with a null total or
    a non-finite amount are reported as unchecked.
    """
    diff = F.col("total_amount") - sum(F.coalesce(name, F.lit(0.0)) for name in CHARGES)
    rounded_cents = F.signum(diff) * F.rint(F.abs(diff) * 100 + _HALF_CENT_NUDGE)
    is_checkable = F.col("total_amount").isNotNull() & is_finite("largest_amount")
    differences = trips.withColumn(
        "largest_amount", F.greatest(*map(F.abs, AMOUNTS))
    ).select(*PERIOD, "vendorid", F.when(is_checkable, rounded_cents).alias("cents"))
    diff_cents = F.col("cents")
    return differences.groupBy(*PERIOD, "vendorid").agg(
        F.count_if(diff_cents.isNull()).alias("unchecked_rows"),
        F.count_if(diff_cents == 0).alias("balanced_rows"),
        F.count_if(diff_cents > 0).alias("over_rows"),
        F.count_if(diff_cents < 0).alias("under_rows"),
        (sum_if(diff_cents != 0, F.abs(diff_cents)) / 100).alias("absolute_gap"),
    )


def matched_reversals(trips: DataFrame) -> DataFrame:
    """Compute monthly gross revenue and revenue net of matched refunds.

    Charges and refunds are counted per trip and amount instead of joined: c charges and r refunds
    give min(c, r) matched pairs, regardless of how many duplicates there are.
    """
    total = F.col("total_amount")
    transaction_counts = (
        trips.filter(
            is_finite_positive("trip_distance")
            & is_finite("total_amount")
            & (total != 0)
        )
        .groupBy(*PERIOD, "vendorid", PICKUP, *ROUTE, F.abs(total).alias("amount"))
        .agg(
            F.count_if(total > 0).alias("charges"),
            F.count_if(total < 0).alias("reversals"),
        )
    )
    charges = F.col("charges")
    amount = F.col("amount")
    pairs = F.least("charges", "reversals")
    return transaction_counts.groupBy(*PERIOD).agg(
        F.sum(charges).alias("charges"),
        F.sum(pairs).alias("matched_reversals"),
        F.sum(F.col("reversals") - pairs).alias("unmatched_reversals"),
        F.sum(charges * amount).alias("gross_revenue"),
        F.sum((charges - pairs) * amount).alias("net_revenue"),
    )


def tip_amendments(trips: DataFrame) -> DataFrame:
    """Summarize trips resubmitted with a different tip, per month and vendor.

    Rows in the same month that differ only in tip and total are versions of one trip. The fact
    table keeps them all, so it overstates an amended trip's revenue by the sum of all versions
    except the one with the highest total.
    """
    tip = F.col("tip_amount")
    total = F.col("total_amount")
    key_columns = [name for name in TRIP if name not in ("tip_amount", "total_amount")]
    version_stats = (
        trips.filter(is_valid() & is_finite("tip_amount") & all_not_null(PICKUP))
        .groupBy(*PERIOD, *key_columns)
        .agg(
            (F.max(tip) - F.min(tip)).alias("raised"),
            (F.sum(total) - F.max(total)).alias("surplus"),
        )
    )
    is_amended = F.col("raised") > 0
    return version_stats.groupBy(*PERIOD, "vendorid").agg(
        trip_count(),
        F.count_if(is_amended).alias("amended_trips"),
        F.sum("raised").alias("tips_added"),
        sum_if(is_amended, F.col("surplus")).alias("overstated_revenue"),
    )


def tip_amendment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much trips resubmitted with a higher tip inflate each vendor's revenue."""
    return tip_amendments(extracts.bronze_trips(spark, data_dir))


def fare_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile trip totals with their charges and report discrepancies by vendor and month."""
    return total_gaps(extracts.bronze_trips(spark, data_dir))


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match refunds to trips to measure how much excluding refunds inflates fact table revenue."""
    return matched_reversals(extracts.bronze_trips(spark, data_dir))
