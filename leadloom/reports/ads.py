"""Ad spend and performance reports. Rows that differ only in their storage position are deduplicated.

Window functions run over daily or monthly aggregates, so the date range bounds their size regardless of data skew.
"""

from pyspark.sql import DataFrame, SparkSession

from leadloom.functions.money import total, total_spend
from leadloom.functions.sql import all_not_null, aliased_columns, safe_divide, struct
from leadloom.functions.times import month_start
from leadloom.operators.ad_history import aggregate_distinct_ad_days
from leadloom.operators.star import AD_KEY, SCOPE_KEY
from leadloom.run import Run
from leadloom.session import checkpoint

_TOTAL_AGGREGATES = {
    "impressions": total("impressions"),
    "clicks": total("clicks"),
    "spend": total_spend(),
}


def campaign_daily_performance(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Compute daily campaign metrics, including CTR, CPC, rolling seven-day spend and cumulative spend."""
    history = Run(spark, data_dir, **options).read_ad_history()
    campaign_key = [*SCOPE_KEY, "campaign_id"]
    window_spec = f"PARTITION BY {', '.join(campaign_key)} ORDER BY unix_date(date)"

    def aggregate_daily(df: DataFrame) -> DataFrame:
        daily_totals = df.groupBy(*campaign_key, "date").agg(
            *aliased_columns(ads="count(DISTINCT ad_id)", **_TOTAL_AGGREGATES)
        )
        return daily_totals.selectExpr(
            "*",
            f"{safe_divide('clicks', 'impressions')} AS ctr",
            f"{safe_divide('spend', 'clicks')} AS cpc",
            f"CAST(sum(spend) OVER ({window_spec} RANGE 6 PRECEDING) AS DECIMAL(29,6)) AS spend_7d",
            f"CAST(sum(spend) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS DECIMAL(29,6)) AS spend_to_date",
        )

    return aggregate_distinct_ad_days(
        history.filter(all_not_null("date")), campaign_key, aggregate_daily
    )


def ad_spend_rollup(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute agency-wide totals (``depth`` 0) with subtotals by project, platform, account and month (1 to 4)."""
    history = Run(spark, data_dir, **options).read_ad_history()
    rollup_columns = [*SCOPE_KEY, "account_id", "month"]

    def aggregate_per_ad(df: DataFrame) -> DataFrame:
        """Pre-aggregate to one row per ad and subtotal, so that a row count gives the distinct ad count."""
        monthly_totals = df.groupBy(
            *AD_KEY, "account_id", *aliased_columns(month=month_start("date"))
        ).agg(*aliased_columns(**_TOTAL_AGGREGATES))
        subtotal_key = struct(
            *(
                f"IF(depth > {index}, {name}, NULL) AS {name}"
                for index, name in enumerate(rollup_columns)
            )
        )
        return (
            monthly_totals.selectExpr(
                "*", f"explode(sequence(0, {len(rollup_columns)})) AS depth"
            )
            .groupBy(
                "platform", "ad_id", "depth", *aliased_columns(subtotal=subtotal_key)
            )
            .agg(*aliased_columns(**_TOTAL_AGGREGATES))
        )

    ad_subtotals = aggregate_distinct_ad_days(
        history, ["platform", "ad_id"], aggregate_per_ad
    ).select("depth", "subtotal.*", "ad_id", *_TOTAL_AGGREGATES)
    # Ensure the grand total row exists even when the history is empty.
    ad_subtotals = ad_subtotals.unionByName(
        spark.sql("SELECT 0 AS depth"), allowMissingColumns=True
    )
    return ad_subtotals.groupBy("depth", *rollup_columns).agg(
        *aliased_columns(ads="count(ad_id)", **_TOTAL_AGGREGATES)
    )


def top_ads_monthly(
    spark: SparkSession, data_dir: str, places: int = 10, **options
) -> DataFrame:
    """Return the top ads by spend per project, platform and month, with their first ingested name and share of spend."""
    history = Run(spark, data_dir, **options).read_ad_history()
    ranking_key = [*SCOPE_KEY, "month"]

    def aggregate_monthly(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*AD_KEY, *aliased_columns(month=month_start("date")))
            .agg(
                *aliased_columns(
                    spend=total_spend(),
                    clicks=total("clicks"),
                    first="min(struct(ingest_seq, ad_name))",
                )
            )
            .selectExpr(
                "* EXCEPT (first)",
                f"(min(first) OVER (PARTITION BY {', '.join(AD_KEY)})).ad_name AS ad_name",
            )
        )

    monthly_ads = checkpoint(
        aggregate_distinct_ad_days(
            history.filter(all_not_null("ad_id", "date")), AD_KEY, aggregate_monthly
        )
    )
    # With a filter on the rank, Spark keeps only the top rows of each input partition before the shuffle.
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(ranking_key)} ORDER BY spend DESC, ad_id)"
    return (
        monthly_ads.selectExpr("*", f"{rank_expr} AS place")
        .filter(f"place <= {places}")
        .join(
            monthly_ads.groupBy(*ranking_key).agg(
                *aliased_columns(all_spend="sum(spend)")
            ),
            ranking_key,
        )
        .selectExpr(
            *ranking_key,
            "place",
            "ad_id",
            "ad_name",
            "spend",
            "clicks",
            f"{safe_divide('spend', 'all_spend')} AS spend_share",
        )
    )


def ad_spend_anomalies(
    spark: SparkSession,
    data_dir: str,
    window_days: int = 14,
    min_days: int = 7,
    factor: int = 3,
    **options,
) -> DataFrame:
    """Flag the days on which an ad's spend exceeds ``factor`` times its median over the preceding ``window_days``.

    Missing days are not treated as zero spend, and the window must contain at least ``min_days`` days with data.
    """
    history = Run(spark, data_dir, **options).read_ad_history()
    window_spec = f"PARTITION BY {', '.join(AD_KEY)} ORDER BY unix_date(date)"
    baseline = f"collect_list(spend) OVER ({window_spec} RANGE BETWEEN {window_days} PRECEDING AND 1 PRECEDING)"

    def with_baseline(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*AD_KEY, "date")
            .agg(*aliased_columns(spend=total_spend()))
            .selectExpr("*", f"{baseline} AS baseline")
        )

    # Use twice the median, which stays a decimal, so the comparison is exact.
    middle_sum = "get(sorted, int((baseline_days - 1) / 2)) + get(sorted, int(baseline_days / 2))"
    return (
        aggregate_distinct_ad_days(
            history.filter(all_not_null("ad_id", "date", "spend")),
            AD_KEY,
            with_baseline,
        )
        .filter(
            f"size(baseline) >= {min_days} AND spend > {factor} * array_min(baseline)"
        )
        .selectExpr(
            "* EXCEPT (baseline)",
            "size(baseline) AS baseline_days",
            "sort_array(baseline) AS sorted",
        )
        .selectExpr("* EXCEPT (sorted)", f"{middle_sum} AS middle_sum")
        .filter(f"middle_sum > 0 AND 2 * spend > {factor} * middle_sum")
        .selectExpr("* EXCEPT (middle_sum)", "double(middle_sum) / 2 AS median_spend")
        .selectExpr("*", f"{safe_divide('spend', 'median_spend')} AS ratio")
    )
