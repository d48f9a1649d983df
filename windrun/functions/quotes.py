"""Column functions that extract totals quotes from an odds snapshot's nested bookmaker array.

A quote is a struct of `total_line`, `over_odds`, `under_odds` and `sportbook`, any of which may be
null. Arrays are in feed order, which determines precedence. The functions never explode the arrays,
so each snapshot stays one row and only the extracted values are shuffled.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTE_TYPE = "struct<total_line: double, over_odds: double, under_odds: double, sportbook: string>"
_IS_TOTALS = "market.key = 'totals'"
_HAS_OVER = f"{_IS_TOTALS} AND array_contains(market.outcomes.name, 'Over')"
_HAS_BOTH_SIDES = f"{_HAS_OVER} AND array_contains(market.outcomes.name, 'Under')"


def first_complete_quote(bookmakers: str) -> Column:
    """Return the quote from the first totals market with both Over and Under outcomes."""
    return _first_quote(bookmakers, _HAS_BOTH_SIDES, _first_outcomes_quote_sql())


def first_over_quote(bookmakers: str) -> Column:
    """Return the quote from the first totals market with an Over outcome."""
    return _first_quote(bookmakers, _HAS_OVER, _first_outcomes_quote_sql())


def first_market_quote(bookmakers: str) -> Column:
    """Return the quote from the first totals market, even if empty, using its last matching outcomes."""
    return _first_quote(
        bookmakers,
        _IS_TOTALS,
        _quote_struct_sql(
            _last_outcome_sql("Over", "Under"),
            _last_outcome_sql("Over"),
            _last_outcome_sql("Under"),
        ),
    )


def complete_quotes(bookmakers: str) -> Column:
    """Return a quote for every totals market with both Over and Under outcomes, in feed order."""
    book_quotes_sql = _bookmaker_quotes_sql(
        _HAS_BOTH_SIDES, _first_outcomes_quote_sql()
    )
    return F.expr(
        f"flatten(transform({bookmakers}, book -> coalesce({book_quotes_sql}, array())))"
    )


def bookmaker_lines(quotes: str) -> Column:
    """Map each bookmaker in a `complete_quotes` array to its first quote's line, omitting null keys and lines."""
    is_first_sql = f"array_position({quotes}.sportbook, quote.sportbook) = place + 1"
    filtered_sql = f"filter({quotes}, (quote, place) -> {is_first_sql} AND quote.total_line IS NOT NULL)"
    entries_sql = (
        f"transform({filtered_sql}, quote -> (quote.sportbook, quote.total_line))"
    )
    return F.expr(f"coalesce(map_from_entries({entries_sql}), map())")


def quoting_bookmakers(bookmakers: str) -> Column:
    """Return the keys of the bookmakers that offer both sides of a totals market."""
    return F.expr(
        f"filter({bookmakers}, book -> exists(book.markets, market -> {_HAS_BOTH_SIDES})).key"
    )


def is_full_quote(quote: str) -> Column:
    """Check whether a quote's line and both prices are non-null."""
    fields = ("total_line", "over_odds", "under_odds")
    return F.expr(" AND ".join(f"{quote}.{field} IS NOT NULL" for field in fields))


def totals_outcomes(bookmakers: str) -> Column:
    """Flatten all totals outcomes into one array, with their original bookmaker, market and outcome positions."""
    return F.expr(f"""
        flatten(transform({bookmakers}, (book, book_pos) ->
            flatten(transform(coalesce(book.markets, array()), (market, market_pos) ->
                transform(
                    coalesce(IF({_IS_TOTALS}, market.outcomes, NULL), array()),
                    (outcome, outcome_pos) -> named_struct(
                        'book_pos', book_pos, 'market_pos', market_pos, 'outcome_pos', outcome_pos,
                        'sportbook', book.key, 'side', outcome.name,
                        'point', nanvl(outcome.point, NULL),
                        'price', nanvl(outcome.price, NULL)))))))""")


def _first_quote(bookmakers: str, condition: str, quote_sql: str) -> Column:
    """Return the first matching market's quote. `coalesce` short-circuits, skipping later bookmakers' markets."""
    book_quote_sql = f"get({_bookmaker_quotes_sql(condition, quote_sql)}, 0)"
    null_quote_sql = f"CAST(NULL AS {_QUOTE_TYPE})"
    return F.expr(
        f"aggregate({bookmakers}, {null_quote_sql}, (found, book) -> coalesce(found, {book_quote_sql}))"
    )


def _bookmaker_quotes_sql(condition: str, quote_sql: str) -> str:
    return (
        f"transform(filter(book.markets, market -> {condition}), market -> {quote_sql})"
    )


def _quote_struct_sql(line_outcome: str, over_outcome: str, under_outcome: str) -> str:
    return f"""named_struct(
        'total_line', nanvl({line_outcome}.point, NULL), 'over_odds', nanvl({over_outcome}.price, NULL),
        'under_odds', nanvl({under_outcome}.price, NULL), 'sportbook', book.key)"""


def _first_outcomes_quote_sql() -> str:
    over_outcome, under_outcome = (
        f"get(market.outcomes, int(array_position(market.outcomes.name, '{side}')) - 1)"
        for side in ("Over", "Under")
    )
    return _quote_struct_sql(over_outcome, over_outcome, under_outcome)


def _last_outcome_sql(*sides: str) -> str:
    condition = " OR ".join(f"outcome.name = '{side}'" for side in sides)
    return f"try_element_at(filter(market.outcomes, outcome -> {condition}), -1)"
