"""Derive the page elements that each step of a crawl route must locate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    coalesce,
    col,
    explode,
    get,
    lit,
    map_from_arrays,
    posexplode,
    when,
)

from priceproof.operators.ordered import SlicedWindow
from priceproof.operators.relational import get_latest_per_key, skew_join

# Form elements for password and email-code sign-in, mapped to the descriptions used in model prompts.
SIGN_IN_ELEMENTS = {
    "username": "account field",
    "password": "password field",
    "login_button": "sign in button",
}
CODE_ELEMENTS = {"code_input": "code field", "continue_button": "continue button"}
BUTTON = "button"


def explode_step_elements(routes: DataFrame) -> DataFrame:
    """Return one row per ``spider``, locate step (``step_ix``) and ``element``.

    ``button_ix`` indexes a route's standalone buttons. A step directly before a sign-in locates that
    form's elements: the verification code form if the route has already read mail, otherwise the password form.
    """

    def precedes_sign_in(step_ix: Column) -> Column:
        return get("steps", step_ix + 1).eqNullSafe("sign_in")

    previous_steps = F.slice("steps", 1, col("step_ix"))
    previous_buttons = F.filter(
        previous_steps,
        lambda step, step_ix: (step == "locate") & ~precedes_sign_in(step_ix),
    )
    elements = (
        when(~precedes_sign_in(col("step_ix")), lit([BUTTON]))
        .when(array_contains(previous_steps, "read_mail"), lit(list(CODE_ELEMENTS)))
        .otherwise(lit(list(SIGN_IN_ELEMENTS)))
    )
    button_ix = when(col("element") == BUTTON, array_size(previous_buttons)).cast(
        "long"
    )
    return (
        routes.select("spider", "steps", posexplode("steps").alias("step_ix", "step"))
        .filter("step = 'locate'")
        .withColumn("element", explode(elements))
        .select("spider", "step_ix", "element", button_ix.alias("button_ix"))
    )


def get_recorded_targets(replies: DataFrame) -> DataFrame:
    """Return each source's distinct locator ``target`` values, indexed by ``button_ix`` in order of first request."""
    requests = (
        replies.filter("task = 'locator'")
        .select("spider", get("asked", 0).alias("target"), "replied_at")
        .dropna()
    )
    window = SlicedWindow(["spider"], ["first_asked", "target"])
    sliced = window.slice(
        requests.groupBy("spider", "target").agg(
            F.min("replied_at").alias("first_asked")
        )
    )
    return window.sum_before(sliced, button_ix=lit(1)).select(
        "spider", "button_ix", "target"
    )


def explode_targets(targets: DataFrame) -> DataFrame:
    """Explode each spider's ordered ``targets`` array into the same columns as ``get_recorded_targets``."""
    return targets.select("spider", posexplode("targets").alias("button_ix", "target"))


def add_known_paths(
    elements: DataFrame, targets: DataFrame, ranked_paths: DataFrame, replies: DataFrame
) -> DataFrame:
    """Add each button's target and the top two XPaths from the latest capture in which its source located that target."""
    join_keys = ["capture_id", "target"]
    with_replies = ranked_paths.join(
        replies.select("reply_id", "spider", "replied_at"), "reply_id"
    )
    latest_captures = get_latest_per_key(
        with_replies, ["spider", "target"], ["replied_at", "reply_id"], ["capture_id"]
    )
    primary, fallback = (
        F.max(when(col("choice_no") == rank, col("xpath"))) for rank in (1, 2)
    )
    top_paths = ranked_paths.groupBy(*join_keys).agg(
        primary.alias("xpath"), fallback.alias("fallback_xpath")
    )
    with_targets = elements.join(targets, ["spider", "button_ix"], "left")
    return with_targets.join(
        skew_join(latest_captures, top_paths, join_keys), ["spider", "target"], "left"
    ).select(
        "spider",
        "step_ix",
        "element",
        "target",
        "capture_id",
        "xpath",
        "fallback_xpath",
    )


def get_locatable_elements(elements: DataFrame) -> DataFrame:
    """Return the elements that have a ``target`` to locate. Form elements use their description as the target."""
    descriptions = SIGN_IN_ELEMENTS | CODE_ELEMENTS
    description = map_from_arrays(
        lit(list(descriptions)), lit(list(descriptions.values()))
    )[col("element")]
    return elements.select(
        "spider", "step_ix", "element", coalesce("target", description).alias("target")
    ).dropna()
