"""Jobs that call an LLM or another external extractor.

The library does not include a network client. A model is any callable that takes instructions and a
message and returns text; it runs on the executors. Without a model, prices are replayed from recorded
replies and elements are located by rule, and every row is flagged accordingly.
"""

import datetime as dt
import logging
import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    isnotnull,
    lit,
    pmod,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import StructType

from priceproof.functions.dates import parse_date
from priceproof.operators import (
    assignment,
    extraction,
    extractors,
    locators,
    replies,
    route_steps,
)
from priceproof.operators.chunks import TOKEN_BUDGET
from priceproof.operators.model_calls import CallPolicy, Model
from priceproof.operators.relational import get_latest_per_key, skew_join
from priceproof.operators.worklist import (
    UNIT_KEYS,
    WORK_COLUMNS,
    is_downloaded,
    filter_series_by_unit_type,
)
from priceproof.plans.extraction import from_feeds
from priceproof.plans.inputs import Inputs
from priceproof.plans.mail import store_trimmed_attachments
from priceproof.plans.status import (
    build_and_publish_report,
    today,
    load_watchlist_lines,
)
from priceproof.plans.worklist import get_attachment_filenames
from priceproof.sources.folders import materialize, materialize_with_metrics
from priceproof.sources.merged_table import MergeOnReadTable
from priceproof.sources.output import (
    Output,
    filter_accepted,
    run_concurrently,
    filter_rejected,
)

_log = logging.getLogger(__name__)

# Elements that the crawler interacts with on publishers' pages.
CRAWL_TARGETS = (
    *route_steps.SIGN_IN_ELEMENTS.values(),
    *route_steps.CODE_ELEMENTS.values(),
    "build report button",
    "dollars button",
    "latest report link",
)


def extraction_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a model request for each page work unit and write the requests as JSON Lines for batch inference."""
    inputs = Inputs(spark, data_dir)
    ready = materialize(
        inputs.ready()
        .filter("profile <> 'named_tables' AND url IS NOT NULL")
        .select(*WORK_COLUMNS)
    )
    requests = extractors.build_page_requests(ready, inputs.captures)
    path = (Output(spark, output_dir).folder / "requests").path
    requests.write.json(path, mode="overwrite")
    return spark.read.json(path, requests.schema)


def assignment_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Model | None = None,
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Build the model requests that assign each series a price guide category or an email attachment.

    If ``model`` is given, the requests are also sent. The replies are saved to ``assignment_replies`` as
    rows for the ``model_replies`` table, from which the worklist reads its assignments.
    """
    inputs = Inputs(spark, data_dir)
    output = Output(spark, output_dir)
    requests = _store_assignment_requests(inputs, inputs.catalog(), output, policy)
    if model:
        output.split(
            "assignment_replies",
            assignment.request_assignments(requests, model, policy),
        )
    return requests


def _store_assignment_requests(
    inputs: Inputs, series: DataFrame, output: Output, policy: CallPolicy
) -> DataFrame:
    series = materialize(
        series.select("spider", "sic", "specification", "extract_spec")
    )
    category_requests = assignment.build_assignment_requests(
        filter_series_by_unit_type(series, inputs.routes, "category"),
        "category",
        policy,
    )
    file_requests = assignment.build_assignment_requests(
        filter_series_by_unit_type(series, inputs.routes, "file"), "filename", policy
    )
    rules = inputs.table("category_rules")
    filenames = get_attachment_filenames(inputs, output)
    return output.screen(
        "assignment_requests",
        assignment.add_request_options(
            category_requests.union(file_requests), rules, filenames
        ),
    )


def _fill_missing_assignments(
    inputs: Inputs, output: Output, model: Model, policy: CallPolicy
) -> Inputs:
    """Request the category and file assignments missing from both recorded replies and this run's earlier calls."""
    replies_dir = output.folder / "assignment_replies"

    def apply_saved_assignments() -> Inputs:
        if not replies_dir.exists():
            return inputs
        run_replies = output.read("assignment_replies", inputs.replies.schema)
        return inputs.with_assignments(
            replies.assignments(inputs.replies.union(run_replies))
        )

    requests = _store_assignment_requests(
        inputs,
        apply_saved_assignments().worklist().filter("readiness = 'no_key'"),
        output,
        policy,
    )
    assignment.request_assignments(requests, model, policy).write.parquet(
        replies_dir.path, mode="append"
    )
    return apply_saved_assignments()


def _fetch_missing_answers(
    questions: DataFrame,
    documents: DataFrame | None,
    extractor: extractors.Extractor,
    output: Output,
    policy: CallPolicy,
) -> DataFrame:
    """Run the extractor on unanswered questions and upsert the results into the ``answers`` table.

    Results are committed in batches of whole work units, so an interruption loses at most one batch.
    """
    answers = MergeOnReadTable(
        output.folder / "answers",
        StructType.fromDDL(extractors.ANSWER_SCHEMA),
        extractors.merge_answers,
    )
    if answers.version >= 0:
        questions = questions.join(
            filter_accepted(answers.read()), extractors.QUESTION_KEYS, "left_anti"
        )
    unanswered, metrics = materialize_with_metrics(questions, n=count("*"))
    n_batches = math.ceil(metrics["n"] / policy.series_per_commit)
    for batch_id in range(n_batches):
        batch = unanswered.filter(pmod(xxhash64(*UNIT_KEYS), n_batches) == batch_id)
        answers.upsert(extractors.answer(batch, documents, extractor, policy))
    output.quarantine("failed_questions", answers.read())
    return filter_accepted(answers.read()).filter("prices IS NOT NULL")


def run_extractor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extractor: extractors.Extractor = extractors.replay_recorded,
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Run an extractor over all work units and join the answers to the ready worklist rows.

    Every answer is validated against the item schema. Failed requests are quarantined without stopping
    the job. Rerunning with the same ``output_dir`` resumes with the unanswered questions only, so each
    new run needs its own directory. The default extractor replays the recorded replies.
    """
    # Store replayed answers separately so that a later live run does not treat them as completed work.
    subdir = (
        "replayed_extractor" if extractor is extractors.replay_recorded else "extractor"
    )
    inputs = Inputs(spark, data_dir)
    output = Output(spark, output_dir).within(subdir)
    ready = output.save("worklist", inputs.ready().select(*WORK_COLUMNS))
    questions = extractors.build_questions(ready, inputs.items())
    answers = _fetch_missing_answers(questions, None, extractor, output, policy)
    return skew_join(ready, answers, [*UNIT_KEYS, "sic"], "left").select(
        "line_no",
        "sic",
        *UNIT_KEYS,
        isnotnull("prices").alias("answered"),
        "prices",
        "price_date_raw",
    )


def model_price_extraction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Model | None = None,
    policy: CallPolicy = CallPolicy(),
    run_date: dt.date | None = None,
    budget: int = TOKEN_BUDGET,
    token_counter: Callable[[str], int] | None = None,
) -> DataFrame:
    """Use an LLM to extract prices from each work unit's page, files or attachments, regardless of layout.

    Returns the latest prices and their source document for each answered worklist row. A document over the
    token ``budget`` is split into chunks that repeat their table names and headers, and every chunk is
    processed. Pass the model's own ``token_counter`` if it has one. Validation and resuming work as in
    ``run_extractor``.

    Without a ``model`` this is a dry run: chunks are saved but not sent, and work units that have chunks
    use the replies recorded up to ``run_date``. These rows are flagged ``replayed`` and have no ``document_id``.
    """
    inputs = Inputs(spark, data_dir)
    output = Output(spark, output_dir)
    return _extract_with_model(
        inputs, output, model, policy, run_date or today(), budget, token_counter
    )


def _extract_with_model(
    inputs: Inputs,
    output: Output,
    model: Model | None,
    policy: CallPolicy,
    run_date: dt.date,
    budget: int,
    token_counter: Callable[[str], int] | None = None,
) -> DataFrame:
    output = output.within("model" if model else "dry_run")
    ready = output.save(
        "worklist", inputs.ready().filter("channel <> 'rows'").select(*WORK_COLUMNS)
    )
    page_units = extraction.get_work_units(
        ready.filter("channel = 'page'").filter(~is_downloaded())
    )
    download_units = extraction.get_work_units(ready.filter(is_downloaded()))
    blocks = run_concurrently(
        inputs.spark,
        lambda: extractors.extract_page_blocks(page_units, inputs.captures),
        lambda: extractors.extract_download_blocks(
            download_units, inputs.downloads, inputs.table("pdf_elements")
        ),
        lambda: extractors.extract_attachment_blocks(
            store_trimmed_attachments(inputs, inputs.routes, output)
        ),
    )
    chunks = output.save(
        "documents",
        extractors.chunk_blocks(reduce(DataFrame.union, blocks), budget, token_counter),
    )
    if model:
        questions = extractors.build_questions(
            ready, inputs.items(run_dates=[]), chunks
        )
        answers = _fetch_missing_answers(
            questions, chunks, extractors.make_model_extractor(model), output, policy
        )
        current_answers = skew_join(
            answers, chunks.drop("document"), extractors.CHUNK_KEYS, "left_semi"
        )
        dated_answers = current_answers.withColumn(
            "price_date", parse_date("price_date_raw")
        )
        order_by = ["price_date", "document_id", "chunk_no"]
        latest_answers = get_latest_per_key(
            dated_answers, [*UNIT_KEYS, "sic"], order_by, ["prices", "price_date_raw"]
        )
        results = skew_join(ready, latest_answers, [*UNIT_KEYS, "sic"])
    else:
        _log.warning(
            "No model was given, so the replies recorded up to %s are replayed.",
            run_date,
        )
        recorded_items = replies.get_latest_items(
            inputs.items().filter(col("run_date") <= run_date), ["spider", "sic"]
        )
        rows_with_chunks = skew_join(
            ready, chunks.select(*UNIT_KEYS).distinct(), UNIT_KEYS, "left_semi"
        )
        results = skew_join(
            rows_with_chunks, recorded_items, ["spider", "sic"]
        ).withColumn("document_id", lit(None).cast("string"))
    result_columns = ["document_id", "prices", "price_date_raw", "price_date"]
    return results.select(
        "line_no", "sic", *UNIT_KEYS, *result_columns, lit(not model).alias("replayed")
    )


def model_status_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: dt.date | None = None,
    model: Model | None = None,
    policy: CallPolicy = CallPolicy(),
    watchlist: DataFrame | str | None = None,
    budget: int = TOKEN_BUDGET,
) -> DataFrame:
    """Run the full status check with LLM-based extraction and write the ranked report.

    The model first fills in missing category and file assignments. Tabular feeds need no model and are
    matched by rule. Answers are saved per ``run_date``, which defaults to today, so a rerun for the same
    date sends only the unanswered requests.

    Without a ``model``, the replies recorded up to ``run_date`` are used instead. The report is then flagged
    ``replayed`` and written to the subdirectory of that name, so it never overwrites a live report.
    """
    run_date, inputs, output = (
        run_date or today(),
        Inputs(spark, data_dir),
        Output(spark, output_dir),
    )
    output = output if model else output.within("replayed")
    run_output = output.within(f"model_runs/run_date={run_date}")
    inputs = inputs.with_lines(
        run_output.screen("watchlist", load_watchlist_lines(inputs, watchlist))
    )
    if model:
        inputs = _fill_missing_assignments(inputs, run_output, model, policy)
    model_items, feed_items = run_concurrently(
        spark,
        lambda: _extract_with_model(
            inputs, run_output, model, policy, run_date, budget
        ),
        lambda: from_feeds(
            inputs,
            inputs.worklist().filter("channel = 'rows'"),
            run_output.within("feeds"),
        ),
    )
    items = run_output.save(
        "items", model_items.unionByName(feed_items, allowMissingColumns=True)
    )
    return build_and_publish_report(items, inputs, run_date, output).withColumn(
        "replayed", lit(not model)
    )


def model_element_location(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Model | None = None,
    targets: Sequence[str] | DataFrame = CRAWL_TARGETS,
    policy: CallPolicy = CallPolicy(),
    budget: int = TOKEN_BUDGET,
) -> DataFrame:
    """Use an LLM to locate fields, buttons and links, trying the full page first and falling back to chunks.

    ``targets`` is either a sequence of descriptions to search for on every page, or the elements per source
    and step from ``route_step_elements``. In the latter case, rows also include ``step_ix`` and ``element``.

    Returns one row per candidate XPath, ranked per page and target; ``chunk_ix`` is null for a full page.
    Failed requests are quarantined. Without a ``model``, page controls are matched by keyword.
    ``found_by`` records which method was used.
    """
    pages = Inputs(spark, data_dir).captures.select("capture_id", "spider", "html")
    elements = None
    if isinstance(targets, DataFrame):
        elements = materialize(route_steps.get_locatable_elements(targets))
        targets_by_source = elements.groupBy("spider").agg(
            sort_array(collect_set("target")).alias("targets")
        )
        pages = skew_join(pages, targets_by_source, ["spider"])
    else:
        pages = pages.withColumn("targets", array_distinct(lit(list(targets))))
    if model:
        output = Output(spark, output_dir).within("element_location")
        page_results = output.split(
            "pages", locators.request_paths_by_page(pages, model, policy)
        )
        chunk_results = output.screen(
            "chunks",
            locators.request_paths_by_chunk(
                filter_rejected(page_results), model, policy, budget
            ),
        )
        paths = locators.explode_proposed_paths(
            chunk_results.unionByName(
                filter_accepted(page_results), allowMissingColumns=True
            )
        )
    else:
        paths = locators.find_paths_by_rule(pages)
    ranked = locators.rank_candidates(paths, "chunk_ix").withColumn(
        "found_by", lit("model" if model else "rule")
    )
    return (
        ranked
        if elements is None
        else skew_join(ranked, elements, ["spider", "target"])
    )
