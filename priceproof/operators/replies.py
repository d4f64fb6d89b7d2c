"""Parse and validate language model replies, which are treated as untrusted input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_size,
    coalesce,
    col,
    expr,
    forall,
    isnotnull,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    try_variant_get,
    when,
)

from priceproof.functions.dates import parse_date, utc_day
from priceproof.functions.json_values import (
    first_field_as_array,
    json_field,
    parse_json_fields,
    json_number,
    json_string,
    parse_json_strict,
)
from priceproof.functions.prices import single_price
from priceproof.operators.relational import evaluate_once, get_latest_per_key

# Deduplication order: the latest reply takes precedence, then the last entry within that reply.
RECENCY_ORDER = ("replied_at", "reply_id", "item_ix")

# The tasks that assign series to documents. Each is also the name of the field that holds the answer.
ASSIGNMENT_TASKS = ("category", "filename")

_RAW_ITEMS_SCHEMA = "array<struct<sic: variant, most_recent_price: array<variant>, price_date: variant>>"


def validate_price_bodies(replies: DataFrame) -> DataFrame:
    """Parse each ``body`` into typed ``items``, or reject the whole reply with a ``reason``."""

    def parse_item(item: Column) -> Column:
        return struct(
            json_string(item["sic"]).alias("sic"),
            transform(item["most_recent_price"], json_number).alias("prices"),
            json_string(item["price_date"]).alias("price_date_raw"),
        )

    def is_valid(item: Column) -> Column:
        all_numeric = coalesce(forall(item["prices"], isnotnull), lit(False))
        return (
            item["sic"].isNotNull() & item["price_date_raw"].isNotNull() & all_numeric
        )

    fields = struct(
        try_variant_get("json", "$.items", _RAW_ITEMS_SCHEMA).alias("items")
    )
    duplicate_key_fallback = parse_json_fields(
        "body", f"items: {_RAW_ITEMS_SCHEMA}"
    ).dropFields("seal")
    parsed = (
        replies.select("*", evaluate_once(json=parse_json_strict("body")))
        .select(
            "*",
            evaluate_once(
                fields=when(isnotnull("json"), fields).otherwise(duplicate_key_fallback)
            ),
        )
        .select(
            "*",
            evaluate_once(
                is_json=isnotnull("fields"), items=transform("fields.items", parse_item)
            ),
        )
    )
    reason = (
        when(isnull("body"), "no body")
        .when(~col("is_json"), "not JSON")
        .when(isnull("items"), "no items array")
        .when(~forall("items", is_valid), "item breaks the schema")
    )
    validated = parsed.select(*replies.columns, "items", reason.alias("reason"))
    return validated.withColumn("items", when(isnull("reason"), col("items")))


def price_items(replies: DataFrame) -> DataFrame:
    """Return one row per item of each valid price reply, and one with ``reason`` and ``body`` per invalid reply."""
    validated = validate_price_bodies(
        replies.filter("task = 'prices'").select(
            "reply_id", "spider", "replied_at", "body"
        )
    )
    exploded = validated.select("*", posexplode_outer("items").alias("item_ix", "item"))
    return exploded.select(
        "reply_id",
        "item_ix",
        "spider",
        "replied_at",
        utc_day("replied_at").alias("run_date"),
        "item.sic",
        "item.prices",
        single_price("item.prices").alias("price"),
        "item.price_date_raw",
        parse_date("item.price_date_raw").alias("price_date"),
        when(isnotnull("reason"), col("body")).alias("body"),
        "reason",
    ).filter("item_ix IS NOT NULL OR reason IS NOT NULL")


def get_latest_items(items: DataFrame, keys: list[str]) -> DataFrame:
    """Return the most recently received item per key."""
    return get_latest_per_key(
        items, keys, RECENCY_ORDER, ["prices", "price", "price_date_raw", "price_date"]
    )


def find_unparseable_replies(replies: DataFrame, task: str) -> DataFrame:
    """Return the replies for ``task`` whose body is not a JSON object wrapping an array, with a ``reason``."""
    unparseable = replies.filter(col("task") == task).filter(
        first_field_as_array("body").isNull()
    )
    return unparseable.select(
        "reply_id",
        "spider",
        "body",
        lit("not a JSON object around a list").alias("reason"),
    )


def assignments(
    replies: DataFrame, tasks: tuple[str, ...] = ASSIGNMENT_TASKS
) -> DataFrame:
    """Return the latest category or file name (``assigned``) that the model chose per task, spider and sic."""
    entries = replies.filter(col("task").isin(*tasks)).select(
        "task",
        "spider",
        "replied_at",
        "reply_id",
        posexplode(first_field_as_array("body")).alias("item_ix", "entry"),
    )
    assigned_value = coalesce(
        *(when(col("task") == task, json_field("entry", task)) for task in tasks)
    )
    parsed = entries.select(
        "task",
        "spider",
        *RECENCY_ORDER,
        evaluate_once(
            sic=json_string(json_field("entry", "sic")),
            assigned=json_string(assigned_value),
        ),
    )
    latest = get_latest_per_key(
        parsed.dropna(subset=["sic", "assigned"]),
        ["task", "spider", "sic"],
        RECENCY_ORDER,
        ["assigned"],
    )
    return latest.select("task", "spider", "sic", "assigned", "reply_id")


def check_completeness(replies: DataFrame) -> DataFrame:
    """Compare requested and returned series per price or assignment reply, listing ``missing`` and ``unexpected`` ones."""
    returned_sics = transform(
        first_field_as_array("body"),
        lambda entry: json_string(json_field(entry, "sic")),
    )
    empty_array = array().cast("array<string>")
    sic_lists = (
        replies.filter(col("task").isin("prices", *ASSIGNMENT_TASKS))
        .select(
            "reply_id",
            "task",
            coalesce("asked", empty_array).alias("asked"),
            evaluate_once(returned=returned_sics),
        )
        .withColumns(
            {
                "readable": isnotnull("returned"),
                "returned": coalesce("returned", empty_array),
            }
        )
    )

    def sorted_difference(left: str, right: str) -> Column:
        return sort_array(array_compact(array_except(left, right)))

    compared = sic_lists.select(
        "reply_id",
        "task",
        "readable",
        array_size("asked").alias("n_asked"),
        array_size("returned").alias("n_returned"),
        sorted_difference("asked", "returned").alias("missing"),
        sorted_difference("returned", "asked").alias("unexpected"),
    )
    is_complete = expr(
        "readable AND n_asked = n_returned AND size(missing) + size(unexpected) = 0"
    )
    return compared.withColumn("complete", is_complete)
