"""Normalize row-based price reports and track each product's price history.

A listing is one product in one report. Window functions here run over one row per listing and date,
so partition size is bounded by the number of dates, regardless of how many rows a listing has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lag,
    last,
    lead,
    lit,
    lower,
    row_number,
    struct,
    weekday,
    when,
    xxhash64,
)

from priceproof.functions.dates import (
    parse_date,
    business_day_to_date,
    business_day_index,
)
from priceproof.functions.prices import (
    NO_PRICE,
    PRICE_COLUMNS,
    preferred_prices,
    price_basis,
    single_price,
)
from priceproof.functions.text import has_word, product_key, strip
from priceproof.operators.ordered import SlicedWindow
from priceproof.operators.relational import (
    evaluate_once,
    get_latest_per_key,
    skew_join,
    materialize_for_join,
)
from priceproof.sources.folders import materialize_with_metrics

REPORT_KEYS = ["spider", "report_url"]
LISTING_KEYS = [*REPORT_KEYS, "listing_key"]
ARRIVAL_ORDER = ["landed_at", "row_id"]

# Raw product labels are stable from day to day, so aggregating by them first avoids computing most keys.
_RAW_PRODUCT_COLUMNS = ["table_name", "product", "frequency"]


def parse_row_dates(price_rows: DataFrame) -> DataFrame:
    """Add ``price_date``, and a rejection ``reason`` for rows without a product or a parseable date."""
    reason = when(~has_word("product"), "no product").when(
        isnull("price_date"), "no readable date"
    )
    return price_rows.select(
        "*", evaluate_once(price_date=parse_date("report_date"))
    ).withColumn("reason", reason)


def normalize_rows(dated_rows: DataFrame, notes: Sequence[str] = ()) -> DataFrame:
    """Replace the raw columns with the listing key and preferred prices. Redelivered rows are not deduplicated."""
    return dated_rows.withColumn("prices", preferred_prices()).select(
        "row_id",
        *REPORT_KEYS,
        "landed_at",
        product_key(*_RAW_PRODUCT_COLUMNS).alias("listing_key"),
        "price_date",
        price_basis().alias("basis"),
        "prices",
        single_price("prices").alias("price"),
        *(name for name in dated_rows.columns if name in ("reason", *notes)),
    )


def get_distinct_products(dated_rows: DataFrame, by_table: bool = False) -> DataFrame:
    """Return the distinct listings in valid dated rows, once per ``table_key`` if ``by_table`` is set."""
    keys = [product_key(*_RAW_PRODUCT_COLUMNS).alias("listing_key")]
    if by_table:
        keys.append(product_key("table_name").alias("table_key"))
    # The count stops the optimizer from collapsing the two aggregations into one that computes a key per row.
    raw_products = (
        dated_rows.groupBy(*REPORT_KEYS, *_RAW_PRODUCT_COLUMNS)
        .count()
        .filter("count > 0")
    )
    return raw_products.select(*REPORT_KEYS, *keys).distinct()


def filter_latest_issues(price_rows: DataFrame) -> DataFrame:
    """Return the valid dated rows of every issue (a report on one date) that is the latest for some listing.

    This prefilter lets ``get_latest_rows`` return the same result without sorting the full history. Each distinct
    date string is parsed once. Issues are identified by hash; a collision only lets an older issue pass the filter.
    """
    date_strings = price_rows.select("report_date").distinct()
    dates, _ = materialize_for_join(
        date_strings.select(
            "*", evaluate_once(price_date=parse_date("report_date"))
        ).dropna()
    )
    dated_rows = skew_join(price_rows, dates, ["report_date"])

    def drop_unnamed_products(df: DataFrame) -> DataFrame:
        return (
            df.select("*", evaluate_once(is_named=has_word("product")))
            .filter("is_named")
            .drop("is_named")
        )

    max_date = F.max("price_date").alias("price_date")
    issue_hash = xxhash64(*REPORT_KEYS, "price_date").alias("issue")
    by_raw_product = drop_unnamed_products(
        dated_rows.groupBy(*REPORT_KEYS, *_RAW_PRODUCT_COLUMNS).agg(max_date)
    )
    by_listing = by_raw_product.groupBy(
        *REPORT_KEYS, product_key(*_RAW_PRODUCT_COLUMNS).alias("listing_key")
    ).agg(max_date)
    latest_issues, _ = materialize_for_join(by_listing.select(issue_hash).distinct())
    return drop_unnamed_products(
        dated_rows.select("*", issue_hash)
        .join(latest_issues, "issue", "left_semi")
        .drop("issue")
    )


def get_latest_rows(dated_rows: DataFrame, notes: Sequence[str] = ()) -> DataFrame:
    """Return the last delivered row for each listing's latest date, normalizing only those rows.

    Expects valid dated rows. The columns named in ``notes`` are passed through.
    """
    by_raw_product = get_latest_per_key(
        dated_rows,
        [*REPORT_KEYS, *_RAW_PRODUCT_COLUMNS],
        ["price_date", *ARRIVAL_ORDER],
        [*PRICE_COLUMNS, *notes],
    )
    return keep_newest(normalize_rows(by_raw_product, notes), notes)


def keep_newest(typed: DataFrame, notes: Sequence[str] = ()) -> DataFrame:
    """Like ``get_latest_rows``, for rows that are already normalized."""
    return get_latest_per_key(
        typed, LISTING_KEYS, ["price_date", *ARRIVAL_ORDER], ["prices", *notes]
    )


def deduplicate_rows(valid_rows: DataFrame) -> DataFrame:
    """Keep the last delivered row for each listing and date."""
    deduplicated = get_latest_per_key(
        valid_rows, [*LISTING_KEYS, "price_date"], ARRIVAL_ORDER, ["prices"]
    )
    return deduplicated.withColumn("price", single_price("prices"))


def get_latest_and_previous_prices(valid_rows: DataFrame) -> DataFrame:
    """Return each listing's latest prices and the most recent earlier price other than ``NO_PRICE``."""
    date_window = Window.partitionBy(*LISTING_KEYS).orderBy("price_date")
    valid_quote = when(col("price") != NO_PRICE, struct("price_date", "price"))
    history = deduplicate_rows(valid_rows).withColumns(
        {
            "previous": last(valid_quote, ignorenulls=True).over(
                date_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "n_dates": row_number().over(date_window).cast("bigint"),
            "next_date": lead("price_date").over(date_window),
        }
    )
    return history.filter("next_date IS NULL").selectExpr(
        *LISTING_KEYS,
        "price_date",
        "prices",
        "price",
        "previous.price_date AS previous_date",
        "previous.price AS previous_price",
        "n_dates",
    )


def find_flat_streaks(valid_rows: DataFrame, min_dates: int) -> DataFrame:
    """Find each listing's runs of at least ``min_dates`` consecutive issues at one price, excluding ``NO_PRICE``."""
    date_window = Window.partitionBy(*LISTING_KEYS).orderBy("price_date")
    flagged = deduplicate_rows(valid_rows).withColumns(
        {
            "moved": ~col("price").eqNullSafe(lag("price").over(date_window)),
            "is_newest": lead("price_date").over(date_window).isNull(),
        }
    )
    streaks = (
        flagged.withColumn("streak_no", count_if("moved").over(date_window))
        .filter(col("price") != NO_PRICE)
        .groupBy(*LISTING_KEYS, "streak_no")
        .agg(
            F.min("price_date").alias("first_date"),
            F.max("price_date").alias("last_date"),
            count("*").alias("n_dates"),
            F.max("price").alias("price"),
            bool_or("is_newest").alias("is_current"),
        )
    )
    return streaks.filter(col("n_dates") >= min_dates).drop("streak_no")


def find_revisions(valid_rows: DataFrame) -> DataFrame:
    """Find rows whose prices differ from the previous delivery for the same listing and date.

    Few listings are delivered twice for a date. An aggregation over three numbers per row finds them,
    so only those rows are sorted; a hash collision only adds an unrevised row to the sort.
    """
    listing_date_keys = [*LISTING_KEYS, "price_date"]
    hashed_rows = valid_rows.select(
        *listing_date_keys,
        *ARRIVAL_ORDER,
        "prices",
        xxhash64(*listing_date_keys).alias("issue"),
    )
    duplicate_keys = (
        hashed_rows.groupBy("issue")
        .agg(expr("min(row_id) < max(row_id) AS is_repeated"))
        .filter("is_repeated")
    )
    arrival_window = SlicedWindow(listing_date_keys, ARRIVAL_ORDER)
    sliced = arrival_window.slice(
        skew_join(hashed_rows, duplicate_keys, ["issue"], "left_semi").distinct()
    )
    changes = arrival_window.last_before(
        sliced, old=struct("landed_at", "prices")
    ).filter("prices <> old.prices")
    return arrival_window.sum_before(changes, n_earlier_changes=lit(1)).select(
        "row_id",
        *listing_date_keys,
        (col("n_earlier_changes") + 1).cast("int").alias("revision_no"),
        single_price("old.prices").alias("old_price"),
        single_price("prices").alias("new_price"),
        expr("(unix_micros(landed_at) - unix_micros(old.landed_at)) DIV 1000000").alias(
            "delay_seconds"
        ),
    )


def find_missed_issues(price_rows: DataFrame) -> DataFrame:
    """Find runs of weekdays on which a daily report was not published, up to the latest date of any daily report."""
    report_dates = (
        price_rows.select(*REPORT_KEYS, "report_date")
        .filter(lower(strip("frequency")) == "daily")
        .distinct()
    )
    issues, metrics = materialize_with_metrics(
        report_dates.select(*REPORT_KEYS, evaluate_once(day=parse_date("report_date")))
        .filter(weekday("day") < 5)
        .select(*REPORT_KEYS, business_day_index("day").alias("issue"))
        .distinct(),
        horizon=F.max("issue"),
    )
    latest_issue = lit(metrics["horizon"]).cast("int")
    next_issue = lead("issue").over(Window.partitionBy(*REPORT_KEYS).orderBy("issue"))
    gaps = issues.select(
        *REPORT_KEYS,
        (col("issue") + 1).alias("first"),
        coalesce(next_issue - 1, latest_issue).alias("last"),
    )
    return gaps.filter(col("first") <= col("last")).select(
        *REPORT_KEYS,
        business_day_to_date(col("first")).alias("gap_start"),
        business_day_to_date(col("last")).alias("gap_end"),
        (col("last") - col("first") + 1).alias("n_weekdays"),
        (col("last") == latest_issue).alias("is_open"),
    )


def count_weekly_listings(valid_rows: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct listing counts per source and week, plus source totals.

    Source totals merge the weekly HyperLogLog sketches instead of rescanning the rows.
    """
    week_start = date_sub("price_date", weekday("price_date")).alias("week_start")
    hashed_rows = valid_rows.select(
        "row_id",
        "spider",
        week_start,
        xxhash64("report_url", "listing_key").alias("listing"),
    )
    weekly_stats = (
        hashed_rows.distinct()
        .groupBy("spider", "week_start")
        .agg(count("*").alias("n_rows"), hll_sketch_agg("listing", 13).alias("sketch"))
    )
    return weekly_stats.groupingSets(
        [["spider", "week_start"], ["spider"]], "spider", "week_start"
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("n_listings"),
    )
