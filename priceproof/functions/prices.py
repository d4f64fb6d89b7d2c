"""Parse raw price cells, select the preferred price basis and reduce price lists to a single value."""

from pyspark.sql import Column
from pyspark.sql.functions import array_size, expr, get, when

# Price bases in order of preference, each mapped to its required columns.
PRICE_BASES = {
    "thirds": ("top_third", "bottom_third"),
    "mostly": ("mostly_high", "mostly_low"),
    "high_low": ("high", "low"),
    "average": ("wtd_avg",),
}
PRICE_COLUMNS = tuple(column for columns in PRICE_BASES.values() for column in columns)

# Sentinel price for a product that is listed without a quote.
NO_PRICE = 0.0

# Matches a decimal number, ignoring dollar signs, commas and surrounding whitespace.
_PRICE_PATTERN = r"[$,\p{IsWhite_Space}]*+-?[$,]*+[0-9][0-9$,]*+(?:\.[$,]*+[0-9][0-9$,]*+)?[$,\p{IsWhite_Space}]*+"


def price_basis() -> Column:
    """Return the first basis in ``PRICE_BASES`` whose columns are all numeric, or "none".

    " $1,204.50" counts as numeric; "-", "n/a" and ranges do not.
    """
    cases = (
        f"WHEN {_all_numeric_sql(columns)} THEN '{basis}'"
        for basis, columns in PRICE_BASES.items()
    )
    return expr(f"CASE {' '.join(cases)} ELSE 'none' END")


def preferred_prices() -> Column:
    """Return the prices for the selected ``price_basis`` as an array, or ``[NO_PRICE]`` if there is none.

    The cells are selected as strings and cast once. Casting each column separately would make the
    generated code too large for the JVM to compile.
    """
    cases = (
        f"WHEN {_all_numeric_sql(columns)} THEN {_concat_sql(columns)}"
        for columns in PRICE_BASES.values()
    )
    prices_sql = f"CASE {' '.join(cases)} ELSE '{NO_PRICE}' END"
    return expr(
        f"CAST(split(regexp_replace({prices_sql}, '[^-.0-9/]', ''), '/') AS ARRAY<DOUBLE>)"
    )


def _concat_sql(columns: tuple[str, ...]) -> str:
    return "(" + " || '/' || ".join(columns) + ")"


def _all_numeric_sql(columns: tuple[str, ...]) -> str:
    return rf"{_concat_sql(columns)} RLIKE r'\A{'/'.join([_PRICE_PATTERN] * len(columns))}\z'"


def single_price(prices: Column | str) -> Column:
    """Return the mean of an array of one or two prices, or null for any other length."""
    first = get(prices, 0)
    second = get(prices, 1)
    length = array_size(prices)
    return when(length == 1, first).when(length == 2, (first + second) / 2)
