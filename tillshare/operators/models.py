"""Learned helpers: daily brand sales forecasts and brand suggestions for unlabelled products."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillshare.functions.columns import EXACT_SUM
from tillshare.functions.dates import Period
from tillshare.operators.sales import brand_partials
from tillshare.session import checkpointed

# --- forecasting -------------------------------------------------------------------------

FORECAST_SCHEMA = "brand string, receipt_date date, forecast_total double, lower_total double, upper_total double"
# A day weighs half as much as one this many days later.
HALF_LIFE_DAYS = 28


def daily_brand_series(branded: DataFrame) -> DataFrame:
    """One row per (brand, sale day) with the day's total amount as a double (NULL as 0)."""
    return branded.groupBy("brand", "receipt_date").agg(
        F.coalesce(F.sum(F.col("total_sum").cast("double")), F.lit(0.0)).alias("total")
    )


def _level_forecast(history_end: dt.date, horizon: int, half_life: int):
    """Weighted median of one brand's daily totals as the level of every forecast day.

    Daily brand totals carry no weekly pattern and have heavy tails, so the median (days without
    sales count as zero) is the point forecast with the smallest absolute error; the 10th and
    90th percentiles bound it.  The whole history counts, recent days more than old ones.
    """
    future = pd.date_range(history_end + dt.timedelta(days=1), periods=horizon, freq="D")

    def forecast(pdf: pd.DataFrame) -> pd.DataFrame:
        series = pd.Series(pdf["total"].to_numpy(dtype=float), index=pd.to_datetime(pdf["receipt_date"]))
        calendar = pd.date_range(series.index.min(), history_end, freq="D")
        totals = series.reindex(calendar, fill_value=0.0).to_numpy()
        weights = 0.5 ** (np.arange(len(totals))[::-1] / half_life)
        order = np.argsort(totals, kind="stable")
        reached = np.cumsum(weights[order]) / weights.sum()
        lo, mid, hi = totals[order][np.minimum(np.searchsorted(reached, [0.1, 0.5, 0.9]), len(totals) - 1)]
        n = len(future)
        return pd.DataFrame(
            {
                "brand": [pdf["brand"].iloc[0]] * n,
                "receipt_date": future.date,
                "forecast_total": np.full(n, mid),
                "lower_total": np.full(n, lo),
                "upper_total": np.full(n, hi),
            }
        )

    return forecast


def forecast_daily(series: DataFrame, history_end: dt.date, horizon: int = 31, half_life: int = HALF_LIFE_DAYS) -> DataFrame:
    """Forecast the daily totals of every brand for ``horizon`` days after ``history_end``.

    Each brand is one group of a row per sale day, however many lines it has, handled in pandas by
    ``applyInPandas``.  A brand that has stopped selling is forecast near zero.
    """
    history = series.where(F.col("receipt_date") <= F.lit(history_end))
    return history.groupBy("brand").applyInPandas(_level_forecast(history_end, horizon, half_life), FORECAST_SCHEMA)


def forecast_accuracy(lines: DataFrame, products: DataFrame, held_out: Period) -> DataFrame:
    """Per brand sold before a held-out period: its sales in it, their forecast, and both errors.

    The forecast sees only days before the period.  Errors are mean absolute differences per day;
    the naive forecast repeats the week before the period.  Lines join every product row of the same hash,
    after they have been summed per day and product; NULL brands are one brand.
    """
    days, last_known = held_out.days(), held_out.first - dt.timedelta(days=1)
    until = lines.where(F.col("receipt_date") <= F.lit(held_out.last))
    daily = checkpointed(brand_partials(until, products, ["receipt_date"]))
    history = daily.select("brand", "receipt_date", F.coalesce(F.col("total_sum").cast("double"), F.lit(0.0)).alias("total"))
    forecast = forecast_daily(history, last_known, days)

    known = daily.select(F.col("brand").alias("_brand"), F.col("receipt_date").alias("_day"), "total_sum")

    def with_sales(rows: DataFrame, day: Column, name: str) -> DataFrame:
        found = rows.join(known, F.col("brand").eqNullSafe(F.col("_brand")) & (day == F.col("_day")), "left")
        return found.withColumn(name, F.coalesce("total_sum", F.lit(0))).drop("_brand", "_day", "total_sum")

    ahead = F.date_diff("receipt_date", F.lit(held_out.first))
    rows = with_sales(forecast, F.col("receipt_date"), "sales")
    rows = with_sales(rows, F.date_add(F.lit(held_out.first), F.pmod(ahead, F.lit(7)) - 7), "week_before")
    return rows.groupBy("brand").agg(
        F.sum("sales").cast(EXACT_SUM).alias("actual_sum"),
        F.sum("forecast_total").alias("forecast_sum"),
        F.avg(F.abs(F.col("forecast_total") - F.col("sales").cast("double"))).alias("forecast_error"),
        F.avg(F.abs(F.col("week_before") - F.col("sales")).cast("double")).alias("naive_error"),
    )


# --- brand suggestions -------------------------------------------------------------------

TOKEN_PATTERN = r"[^\p{L}\p{N}]+"


def product_tokens(products: DataFrame) -> DataFrame:
    """Distinct lower-case words of each product name, those with digits included.

    Sizes such as ``1л`` occur with many brands, so their votes weigh little.
    """
    words = F.explode(F.array_distinct(F.split(F.lower(F.col("product_name")), TOKEN_PATTERN)))
    return (
        products.select("product_name_hash", words.alias("token"))
        .where("token <> ''")
        .distinct()
    )


def token_votes(train: DataFrame) -> DataFrame:
    """Per word: the brand most labelled products containing it carry, and how surely.

    ``train`` holds (product_name_hash, product_name, brand).  ``purity`` is the share of
    the word's products carrying that brand, smoothed as n_brand / (n_word + 1) so a word
    seen once is less sure than a word seen often with one brand; ``support`` is n_brand.
    """
    labelled = train.select("product_name_hash", "brand").distinct()
    tokens = product_tokens(train).join(labelled, "product_name_hash")
    per_brand = tokens.groupBy("token", "brand").agg(F.countDistinct("product_name_hash").alias("n_tb"))
    per_token = tokens.groupBy("token").agg(F.countDistinct("product_name_hash").alias("n_t"))
    top = per_brand.groupBy("token").agg(F.max(F.struct("n_tb", "brand")).alias("top"))
    return top.join(per_token, "token").select(
        "token",
        F.col("top.brand").alias("brand"),
        (F.col("top.n_tb") / (F.col("n_t") + 1)).alias("purity"),
        F.col("top.n_tb").alias("support"),
    )


def predict_brands(train: DataFrame, targets: DataFrame, fallback_brand: str | None) -> DataFrame:
    """One suggested brand per target product: the brand of its most telling word.

    Among a product's words seen in training, the one with the highest purity (then
    support) decides; a brand's own name is usually that word.  Each target word meets
    one vote row, so the work is bounded by the product's own words.  Products none of
    whose words were seen get ``fallback_brand``.
    """
    votes = token_votes(train)
    best = (
        product_tokens(targets)
        .join(votes, "token")
        .groupBy("product_name_hash")
        .agg(F.max(F.struct("purity", "support", "brand")).alias("best"))
    )
    hashes = targets.select("product_name_hash").distinct()
    return hashes.join(best, "product_name_hash", "left").select(
        "product_name_hash", F.coalesce(F.col("best.brand"), F.lit(fallback_brand)).alias("brand_pred")
    )
