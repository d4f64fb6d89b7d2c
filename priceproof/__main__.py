"""Command-line entry point: ``python -m priceproof JOB --data FOLDER --output FOLDER``."""

import argparse
import datetime as dt
import inspect
import pkgutil
from collections.abc import Callable, Mapping, Sequence

from priceproof.jobs import JOBS
from priceproof.session import build_session
from priceproof.sources.output import Output


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    summaries = "\n".join(
        f"  {name:<28}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="priceproof",
        description="Run one job and store its result as the Parquet table results/JOB in the output folder.",
        epilog=f"jobs:\n{summaries}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
        argument_default=argparse.SUPPRESS,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output",
        required=True,
        help="folder for results, quarantines and restart state",
    )
    parser.add_argument(
        "--scratch",
        help="shared folder for intermediate tables, in place of spark.checkpoint.dir",
    )
    parser.add_argument(
        "--run-date",
        type=dt.date.fromisoformat,
        help="day of a status check, as YYYY-MM-DD",
    )
    parser.add_argument(
        "--watchlist", help="CSV file or folder to use in place of the watchlist table"
    )
    parser.add_argument(
        "--files",
        help="folder of JSON, .eml or report files, for the jobs that load them",
    )
    parser.add_argument(
        "--model", type=pkgutil.resolve_name, help="language model, as module:function"
    )
    parser.add_argument(
        "--extractor",
        type=pkgutil.resolve_name,
        help="price extractor, as module:function",
    )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    parser = _build_parser(jobs)
    options = vars(parser.parse_args(argv))
    job_name = options.pop("job")
    data_dir = options.pop("data")
    output_dir = options.pop("output")
    spark_conf = (
        {"spark.checkpoint.dir": options.pop("scratch")}
        if "scratch" in options
        else None
    )
    job_params = inspect.signature(jobs[job_name]).parameters
    if unknown := sorted(options.keys() - job_params.keys()):
        parser.error(f"{job_name} takes no {', '.join(unknown)}")
    if "output_dir" in job_params:
        options["output_dir"] = output_dir
    spark = build_session(settings=spark_conf)
    result = Output(spark, output_dir).save(
        f"results/{job_name}", jobs[job_name](spark, data_dir, **options)
    )
    print(f"{job_name}: {result.count()} rows in {output_dir}/results/{job_name}")


if __name__ == "__main__":
    main()
