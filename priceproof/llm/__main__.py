"""Command-line entry point for corpus queries: ``python -m priceproof.llm JOB --data FOLDER --output FOLDER``."""

from priceproof.__main__ import main
from priceproof.llm import queries

JOBS = (
    queries.archived_pages,
    queries.page_articles,
    queries.quality_verdicts,
    queries.quality_scores,
    queries.filter_interactions,
    queries.texts_without_boilerplate,
    queries.simhash_groups,
    queries.benchmark_overlap,
    queries.secret_findings,
    queries.license_findings,
    queries.maximal_chats,
    queries.shared_prefixes,
    queries.packing_layout,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
