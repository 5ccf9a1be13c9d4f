"""Validate and deduplicate the raw price feed into one close per company and trading day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorloom.functions.scalars import finite, is_finite
from sectorloom.operators.calendar import TradingCalendar
from sectorloom.operators.ranking import get_latest_by_key

CLOSE_KEY = ("trade_date", "company")
ARRIVAL_ORDER = ("received_at", "quote_id")


def validate_quotes(quotes: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Add each quote's first failed check, if any, as ``problem``, along with a ``rejected`` flag.

    Non-positive prices are flagged because their logarithm is undefined, but are not rejected.
    """
    rejection_reason = (
        F.when(F.isnull("company"), "no_company")
        .when(F.isnull("trade_date"), "no_date")
        .when(F.isnull("day_no"), "off_calendar")
        .when(F.isnull("price"), "no_price")
        .when(~is_finite("price"), "not_finite")
    )
    return calendar.number(quotes, keep_others=True).select(
        *quotes.columns,
        F.coalesce(rejection_reason, F.when(F.col("price") <= 0, "not_positive")).alias(
            "problem"
        ),
        rejection_reason.isNotNull().alias("rejected"),
    )


def rejected_quotes(quotes: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Return the quotes rejected by validation, with the reason in ``problem``."""
    return validate_quotes(quotes, calendar).where("rejected").drop("rejected")


def filter_valid_quotes(quotes: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Keep quotes with a company, a trading day and a finite price, and add ``day_no``."""
    return calendar.number(quotes.where(F.isnotnull("company") & is_finite("price")))


def get_latest_quotes(valid_quotes: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the last valid quote received per company and day, breaking ties by highest ID."""
    return get_latest_by_key(
        valid_quotes.drop("day_no"), CLOSE_KEY, ARRIVAL_ORDER, *extra_aggs
    )


def get_daily_closes(
    quotes: DataFrame, calendar: TradingCalendar, *, keep_unpriced: bool = False
) -> DataFrame:
    """Return the daily closes as ``day_no, company, price``.

    With ``keep_unpriced``, a company's invalid quotes collapse into one placeholder row with a null
    day and price. This retains companies with no closes without a second scan of the feed.
    """
    if keep_unpriced:
        company_quotes = calendar.number(
            quotes.where(F.isnotnull("company")), keep_others=True
        )
        is_valid = F.isnotnull("day_no") & is_finite("price")
        indexed_quotes = company_quotes.withColumns(
            {c: F.when(is_valid, F.col(c)) for c in ("day_no", "price")}
        )
    else:
        indexed_quotes = filter_valid_quotes(quotes, calendar)
    candidates = indexed_quotes.select("company", "day_no", *ARRIVAL_ORDER, "price")
    return get_latest_by_key(candidates, ["day_no", "company"], ARRIVAL_ORDER).drop(
        *ARRIVAL_ORDER
    )


def filter_newer_closes(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Keep incoming closes that are new or arrived after the existing close for the same key."""
    existing_versions = existing.select(
        *CLOSE_KEY, F.struct(*ARRIVAL_ORDER).alias("_saved")
    )
    return (
        incoming.join(existing_versions, list(CLOSE_KEY), "left")
        .where(F.isnull("_saved") | (F.struct(*ARRIVAL_ORDER) > F.col("_saved")))
        .select(*incoming.columns)
    )


def compare_prices(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the old price, upserted price and merge action per company and day in either table."""
    old_price = F.col("old_price")
    new_price = F.col("new_price")
    merge_action = (
        F.when(old_price.isNull(), "inserted")
        .when(new_price.isNull(), "kept")
        .when(old_price == new_price, "unchanged")
        .otherwise("updated")
    )
    target = history.select(*CLOSE_KEY, F.col("price").alias("old_price"))
    source = incoming.select(*CLOSE_KEY, F.col("price").alias("new_price"))
    return (
        target.join(source, list(CLOSE_KEY), "full")
        .withColumns(
            {"price": F.coalesce(new_price, old_price), "merge_action": merge_action}
        )
        .select("company", "trade_date", "old_price", "price", "merge_action")
    )


def sketch_companies(quotes: DataFrame, precision: int = 14) -> DataFrame:
    """Profile each company's prices: exact counts, min and max, and an approximate distinct count.

    The HyperLogLog sketch has ``2**precision`` registers; 14 gives a standard error of 0.8%. As in
    the exact profiles, missing prices count as one additional distinct value.
    """
    price = finite("price")
    n_missing = F.count_if(price.isNull())
    sketch = F.hll_sketch_agg(
        F.when(price.isNotNull(), F.xxhash64(price + 0.0)), precision
    )
    return (
        quotes.where(F.isnotnull("company"))
        .groupBy("company")
        .agg(
            F.count("*").alias("n_rows"),
            n_missing.alias("n_missing"),
            F.min(price).alias("min_price"),
            F.max(price).alias("max_price"),
            (F.hll_sketch_estimate(sketch) + (n_missing > 0).cast("long")).alias(
                "approx_distinct"
            ),
        )
    )
