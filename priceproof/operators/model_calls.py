"""Calling an outside service from the executors, so that one failing request harms no other."""

import json
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    collect_list,
    count,
    inline,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from priceproof.functions.python_values import per_value
from priceproof.operators.relational import skew_join

# A language model: given instructions and a message, it returns the text of its reply.
Model = Callable[[str, str], str]

# What stands between the things asked for, as JSON, and the document in a message to a model.
MESSAGE_SEPARATOR = ", \n "


@dataclass(frozen=True)
class CallPolicy:
    """How a service is used.

    A failed call is repeated up to ``attempts`` in all, after a pause that doubles each time.
    ``parallel_calls`` defaults to the cluster's cores. A request holds about ``series_per_request``
    series, and answers are stored after about every ``series_per_commit``.
    """

    attempts: int = 3
    pause_seconds: float = 1.0
    parallel_calls: int | None = None
    series_per_request: int = 100
    series_per_commit: int = 1_000_000


def batch_series(
    series: DataFrame, group: list[str], fields: list[str], policy: CallPolicy
) -> DataFrame:
    """Split each group's series by hash into requests: ``request_no`` and ``series``, the sics with their fields."""
    sizes = series.groupBy(*group).agg(
        ceil(count("*") / policy.series_per_request).alias("n_requests")
    )
    return (
        skew_join(series, sizes, group)
        .groupBy(*group, pmod(xxhash64("sic"), "n_requests").alias("request_no"))
        .agg(sort_array(collect_list(struct("sic", *fields))).alias("series"))
    )


def call_service(
    requests: DataFrame, request: Column, service: Callable, policy: CallPolicy
) -> DataFrame:
    """Add the ``body`` that the service returns for each row's request, or the ``error`` of its last attempt.

    An answer that is not text is written as JSON. Store the result before using it twice.
    """

    def ask(value) -> tuple[str | None, str | None]:
        error = None
        for attempt in range(policy.attempts):
            if attempt:
                time.sleep(policy.pause_seconds * 2 ** (attempt - 1))
            try:
                answer = service(value)
                return (
                    answer.encode(errors="replace").decode()
                    if isinstance(answer, str)
                    else json.dumps(answer)
                ), None
            except Exception as failure:
                error = ascii(failure)
        return None, error

    return requests.select(
        "*",
        inline(array(per_value(ask, "struct<body: string, error: string>")(request))),
    )


def repartition_requests(
    requests: DataFrame, keys: list[str], policy: CallPolicy
) -> DataFrame:
    """Spread requests over as many tasks as may call at once; by their size alone they would share one."""
    return requests.repartition(
        policy.parallel_calls or requests.sparkSession.sparkContext.defaultParallelism,
        *keys,
    )
