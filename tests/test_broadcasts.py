"""Tests that DataFrames that grow with the input are broadcast only after their size has been measured."""

import re

from priceproof.operators import overlap
from priceproof.plans.inputs import Inputs


def get_planned_joins(df) -> list[str]:
    return re.findall(r"\w+Join .*", df._jdf.queryExecution().executedPlan().toString())


def test_exploded_words_are_not_broadcast(spark, tmp_path):
    keys_df = spark.range(2000).selectExpr(
        "concat_ws(' ', 'pork loin', id % 50, id) AS key", "id % 3 = 0 AS is_probe"
    )
    keys_df.write.parquet(str(tmp_path / "sets"))
    sorted_df = overlap._sort_words_by_rarity(
        spark.read.parquet(str(tmp_path / "sets")), []
    )
    _, broadcast_node, broadcast_plan = (
        sorted_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("BroadcastExchange")
    )
    assert broadcast_node and "explode" not in broadcast_plan
    assert sorted_df.count() == 2000


def test_watchlist_is_not_broadcast_based_on_file_size(spark, small):
    (join,) = get_planned_joins(Inputs(spark, small.path).catalog(with_specs=False))
    assert join.startswith("SortMergeJoin")
