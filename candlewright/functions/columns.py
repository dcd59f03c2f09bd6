"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; nothing calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEE = 0.02
STAKE = 1.0
CANDLE_INTERVAL_S = 300

PRICE_COLUMNS = ["yes_price", "no_price", "btc_binance", "btc_coinbase", "btc_kraken"]
EXCHANGES = ["binance", "coinbase", "kraken"]


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """Double value with NaN turned into NULL (Spark orders NaN above every number)."""
    x = col_(c).cast("double")
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def clean_doubles(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Widen float/double columns to double and turn NaN into NULL, keeping column order."""
    numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.FloatType, T.DoubleType))}
    targets = numeric if columns is None else numeric & set(columns)
    return df.select(*[nan_to_null(f.name).alias(f.name) if f.name in targets else F.col(f.name)
                       for f in df.schema.fields])


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num/den, NULL when den is 0 or either side is NULL (never raises under ANSI mode)."""
    return F.try_divide(col_(num), col_(den))


def round6(c: str | Column) -> Column:
    """Round stored float32 quotes to 6 places so gates compare the decimal that was quoted."""
    return F.round(col_(c), 6)


def epoch_seconds(ts: str | Column) -> Column:
    """Fractional epoch seconds of a timestamp."""
    return F.unix_micros(col_(ts)) / F.lit(1_000_000.0)


def floor_epoch_seconds(ts: str | Column) -> Column:
    """Whole epoch seconds (floor) of a timestamp."""
    return F.floor(F.unix_micros(col_(ts)) / F.lit(1_000_000)).cast("long")


def bool_to_double(c: str | Column) -> Column:
    """True -> 1.0, False -> 0.0, NULL stays NULL."""
    return col_(c).cast("double")


def strategy_tag(c: str | Column = "strategy_id") -> Column:
    """Strategy label used by reports: the id, or 'unknown' for legacy rows without one."""
    return F.coalesce(col_(c), F.lit("unknown"))


def win_payout(price: str | Column, stake: str | Column | None = None, fee: float = FEE) -> Column:
    """Net P&L of a winning binary position bought at ``price``: fee charged on the gross payout.

    NULL where the price is 0, which buys no defined number of shares.
    """
    s = F.lit(STAKE) if stake is None else col_(stake)
    return s * F.try_divide(F.lit(1.0), col_(price)) * (F.lit(1.0) - F.lit(fee)) - s


def roi(pnl: str | Column, stake_sum: str | Column) -> Column:
    """Return on staked capital in percent, NULL when nothing was staked."""
    return F.try_divide(F.lit(100.0) * col_(pnl), col_(stake_sum))


def round_half_away(c: str | Column, places: int) -> Column:
    """Decimal rounding half away from zero (Spark's ``round``)."""
    return F.round(col_(c), places)


def round_half_even(c: str | Column, places: int = 0) -> Column:
    """Decimal rounding half to even (Spark's ``bround``)."""
    return F.bround(col_(c), places)


def constant_key(df: DataFrame, name: str = "_one") -> DataFrame:
    return df.withColumn(name, F.lit(1))


def attach_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    ``scalars`` must be a global aggregate (exactly one row), so broadcasting it is
    bounded by construction; the join is an equi-join on a constant key.
    """
    return (df.withColumn("_one", F.lit(1))
              .join(F.broadcast(scalars.withColumn("_one", F.lit(1))), on="_one", how="inner")
              .drop("_one"))
