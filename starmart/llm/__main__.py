"""Command-line entry point for the corpus jobs: ``python -m starmart.llm <job> <source> [options]``."""

from starmart.cli import main
from starmart.llm import queries

JOBS = (
    queries.main_texts,
    queries.document_languages,
    queries.exact_copies,
    queries.near_copies,
    queries.benchmark_overlap,
    queries.document_licenses,
    queries.model_scores,
    queries.packed_sequences,
    queries.curve_shards,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
