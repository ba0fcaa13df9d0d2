"""Score transaction anomalies against per-user and per-currency baselines.

A user's baseline is computed leave-one-out from their transactions in that currency, so an outlier
cannot mask itself. It is shrunk towards the currency baseline, which dominates for users with
little history. Monetary values are compared on a signed log scale.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    floor,
    greatest,
    lit,
    log,
    sqrt,
    struct,
    try_divide,
    zeroifnull,
)

from ledgerlog.functions import money, utc
from ledgerlog.operators.lookup import broadcast_if_small, lookup_join
from ledgerlog.workspace import checkpoint

# Weight of the currency prior, as an equivalent number of the user's own transactions.
CURRENCY_WEIGHT = 5

# Minimum standard deviation on the log scale, to tolerate small changes in a fixed fee.
MIN_DEVIATION = 0.25

_DAY_PARTS = 8
_MEASURES = ("amount", "balance", "gap")


def _moments(measure: str) -> list[Column]:
    value = col(f"log_{measure}")
    return [
        F.count(value).alias(f"{measure}_count"),
        F.sum(value).alias(f"{measure}_sum"),
        F.sum(value * value).alias(f"{measure}_squares"),
    ]


def _abs_z_score(value: Column, mean: Column, mean_square: Column) -> Column:
    variance = greatest(mean_square - mean * mean, lit(MIN_DEVIATION**2))
    return F.abs(value - mean) / sqrt(variance)


def _money_score(measure: str) -> Column:
    """Average the absolute z-scores against the user and currency baselines."""
    value = col(f"log_{measure}")
    user = col("user")
    currency = col("market")
    count, total, squares = (
        f"{measure}_{moment}" for moment in ("count", "sum", "squares")
    )
    mean, mean_square = (
        try_divide(currency[name], currency[count]) for name in (total, squares)
    )
    weight = user[count] - 1 + CURRENCY_WEIGHT
    user_z_score = _abs_z_score(
        value,
        (user[total] - value + mean * CURRENCY_WEIGHT) / weight,
        (user[squares] - value * value + mean_square * CURRENCY_WEIGHT) / weight,
    )
    return zeroifnull((user_z_score + _abs_z_score(value, mean, mean_square)) / 2)


def _timing_score() -> Column:
    """Score how much rarer than uniform this time of day is for the user, on a z-score scale."""
    user = col("user")
    currency = col("market")
    day_part = col("day_part")
    currency_share = currency["day_parts"][day_part] / currency["transactions"]
    smoothed_share = (
        user["day_parts"][day_part] - 1 + currency_share * CURRENCY_WEIGHT
    ) / (user["transactions"] - 1 + CURRENCY_WEIGHT)
    return sqrt(greatest(-2 * log(smoothed_share * _DAY_PARTS), lit(0.0)))


def _select_measures(ledger: DataFrame) -> DataFrame:
    values = (col("amount"), money.lowest_balance(), money.balance_gap())
    return ledger.select(
        "id",
        "user_id",
        "timestamp",
        money.reporting_currency().alias("currency"),
        "amount",
        floor(utc.hour_of_day("timestamp") * _DAY_PARTS / 24)
        .cast("int")
        .alias("day_part"),
        *(
            money.signed_log(value).alias(f"log_{name}")
            for name, value in zip(_MEASURES, values)
        ),
    )


def _with_profiles(df: DataFrame) -> DataFrame:
    """Join aggregate statistics per user and currency (``user``) and per currency (``market``)."""
    keys = ["user_id", "currency"]
    part_cols = [f"part_{part}" for part in range(_DAY_PARTS)]
    aggs = (
        F.count("*").alias("transactions"),
        *(moment for measure in _MEASURES for moment in _moments(measure)),
        *(
            count_if(col("day_part") == part).alias(name)
            for part, name in enumerate(part_cols)
        ),
    )
    user_stats = df.groupBy(*keys).agg(*aggs)
    currency_stats = df.groupBy("currency").agg(*aggs)
    profile = struct(
        *user_stats.drop(*keys, *part_cols).columns,
        array(*part_cols).alias("day_parts"),
    )
    with_user_profile = lookup_join(
        df, user_stats.select(*keys, profile.alias("user")), keys
    )
    currency_profiles = broadcast_if_small(
        currency_stats.select("currency", profile.alias("market"))
    )
    return lookup_join(with_user_profile, currency_profiles, ["currency"])


def score_unusual_transactions(ledger: DataFrame) -> DataFrame:
    """Compute approximate z-scores for each transaction's amount, timing, balance and balance gap.

    ``score`` is the L2 norm of the four scores, and ``main_factor`` names the largest. A missing
    value scores 0.
    """
    factors = {name: _money_score(name) for name in _MEASURES} | {
        "timing": _timing_score()
    }
    scored = _with_profiles(checkpoint(_select_measures(ledger))).select(
        "id",
        "user_id",
        "timestamp",
        "currency",
        "amount",
        *(
            F.round(factor, 3).alias(f"{name}_score")
            for name, factor in factors.items()
        ),
    )
    scores = {name: col(f"{name}_score") for name in factors}
    score_structs = (
        struct(score.alias("score"), lit(name).alias("name"))
        for name, score in scores.items()
    )
    return scored.withColumns(
        {
            "score": F.round(sqrt(sum(score * score for score in scores.values())), 3),
            "main_factor": greatest(*score_structs)["name"],
        }
    )
