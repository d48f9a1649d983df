"""Odds conversion and settlement for bets on a game's total runs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

STAKE = 100


def american_to_decimal(price: str) -> Column:
    """Convert American odds to decimal odds, rounded half-even to two places; null for 0."""
    profit_sql = f"IF({price} > 0, {price} / 100D, try_divide(100D, abs({price})))"
    return F.expr(f"bround(1 + {profit_sql}, 2)")


def settle_outcome(runs: str, line: str) -> Column:
    """Return `Over`, `Under` or `Push`, or null if `runs` or `line` is null."""
    return F.expr(f"""
        CASE WHEN {runs} > {line} THEN 'Over'
             WHEN {runs} < {line} THEN 'Under'
             WHEN {runs} = {line} THEN 'Push' END""")


def payout(side: str, outcome: str, odds: str) -> Column:
    """Return the gross payout for a stake on `side` (`Over` or `Under`). A win with null odds pays 0."""
    return F.expr(f"""
        CASE WHEN {outcome} = '{side}' THEN {STAKE} * coalesce({odds}, 0D)
             WHEN {outcome} = 'Push' THEN {STAKE}D
             WHEN {outcome} IS NOT NULL THEN 0D END""")


def over_probability(margin: str) -> Column:
    """Convert the predicted margin over the line to an Over probability using the logistic function."""
    return F.expr(f"1 / (1 + exp(-({margin})))")
