"""Parse international date formats, inferring per report whether a date like 3/4/2025 is month-first or day-first.

A date such as 28/03/2025 is valid in only one order and counts as a vote for it. The report's ambiguous dates use
the majority order. Votes are partially aggregated before the shuffle, so reports can be of any size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    when,
)

from priceproof.functions.dates import parse_date
from priceproof.functions.text import strip
from priceproof.operators.relational import evaluate_once, skew_join

MONTH_FIRST = "month_first"
DAY_FIRST = "day_first"
UNDECIDED = "undecided"

WEEKDAYS = "monday tuesday wednesday thursday friday saturday sunday".split()

_LEADING_WEEKDAY_PATTERN = r"(?i)\A(?:{})(?!\p{{L}}),?".format(
    "|".join(f"{day[:3]}(?:{day[3:]})?" for day in WEEKDAYS)
)
_ORDINAL_PATTERN = r"(?i)(?<![0-9])([0-9][0-9]?)(?:st|nd|rd|th)(?![\p{L}\p{N}])"
_NUMERIC_DATE_PATTERN = r"\A([0-9][0-9]?)[/.-]([0-9][0-9]?)[/.-]((?!0000)[0-9]{4})\z"
# Patterns for dates without a year, mapped to the separator used to append one.
_YEARLESS_DATE_SEPARATORS = {
    r"\A[A-Za-z]+ [0-9][0-9]?\z": ", ",
    r"\A[0-9][0-9]? [A-Za-z]+\z": " ",
}


def add_date_candidates(
    df: DataFrame, text_col: str, default_year: Column
) -> DataFrame:
    """Add the candidate dates for ``text_col``, after stripping any leading weekday and ordinal suffix.

    Two numbers followed by a year populate ``month_first`` and ``day_first``, each null if invalid. Other ``parse_date``
    formats populate ``spelt``, as do "Mar 7" and "7 Mar", which set ``lack_year`` and use ``default_year``.
    """
    plain = col("plain")

    def parse_numeric(template: str) -> Column:
        return when(
            plain.rlike(_NUMERIC_DATE_PATTERN),
            regexp_replace(plain, _NUMERIC_DATE_PATTERN, template).try_cast("date"),
        )

    normalized = regexp_replace(
        strip(regexp_replace(strip(text_col), _LEADING_WEEKDAY_PATTERN, "")),
        _ORDINAL_PATTERN,
        "$1",
    )
    year_separator = coalesce(
        *(
            when(plain.rlike(pattern), sep)
            for pattern, sep in _YEARLESS_DATE_SEPARATORS.items()
        )
    )
    with_year = coalesce(
        concat(plain, "before_year", default_year.cast("string")),
        when(~plain.rlike(_NUMERIC_DATE_PATTERN), plain),
    )
    numeric_dates = {
        MONTH_FIRST: parse_numeric("$3-$1-$2"),
        DAY_FIRST: parse_numeric("$3-$2-$1"),
    }
    return (
        df.select("*", evaluate_once(plain=normalized))
        .select("*", evaluate_once(before_year=year_separator, **numeric_dates))
        .select(
            "*", evaluate_once(completed=with_year, lack_year=isnotnull("before_year"))
        )
        .select(
            *df.columns,
            *numeric_dates,
            evaluate_once(spelt=parse_date("completed")),
            "lack_year",
        )
    )


def infer_date_orders(candidates: DataFrame, report_keys: Sequence[str]) -> DataFrame:
    """Infer each report's ``date_order`` by majority vote, with counts of the votes and ``n_ambiguous`` dates."""
    votes = candidates.groupBy(*report_keys).agg(
        count_if(isnotnull(MONTH_FIRST) & isnull(DAY_FIRST)).alias("n_month_first"),
        count_if(isnotnull(DAY_FIRST) & isnull(MONTH_FIRST)).alias("n_day_first"),
        count_if(_is_ambiguous()).alias("n_ambiguous"),
    )
    margin = col("n_month_first") - col("n_day_first")
    return votes.withColumn(
        "date_order",
        when(margin > 0, MONTH_FIRST).when(margin < 0, DAY_FIRST).otherwise(UNDECIDED),
    )


def settle_dates(
    candidates: DataFrame, date_orders: DataFrame, report_keys: Sequence[str]
) -> DataFrame:
    """Resolve the candidate date columns into ``date_order``, ``price_date`` and ``is_guess``.

    Undecided reports default to month-first. ``is_guess`` flags dates that rely on this default or on a default year.
    """
    date_order = col("date_order")
    price_date = coalesce(
        "spelt", when(date_order == DAY_FIRST, col(DAY_FIRST)), MONTH_FIRST, DAY_FIRST
    )
    is_guess = (col("lack_year") & isnotnull("spelt")) | (
        (date_order == UNDECIDED) & _is_ambiguous()
    )
    return (
        skew_join(
            candidates,
            date_orders.select(*report_keys, date_order),
            report_keys,
            "left",
        )
        .withColumns(
            {"price_date": price_date, "is_guess": coalesce(is_guess, lit(False))}
        )
        .drop(MONTH_FIRST, DAY_FIRST, "spelt", "lack_year")
    )


def _is_ambiguous() -> Column:
    return col(MONTH_FIRST) != col(DAY_FIRST)
