"""Apply a corpus operator to a folder of tables, and store its result as Parquet."""

import argparse
from collections.abc import Sequence

from tallymill.llm import queries
from tallymill.session import build_session

JOBS = {
    "languages": queries.document_languages,
    "quality": queries.quality_scores,
    "near-duplicates": queries.near_duplicates,
    "benchmark-leaks": queries.benchmark_leaks,
    "personal-data": queries.personal_data,
    "tokens": queries.token_digests,
    "shards": queries.document_shards,
    "url-verdicts": queries.page_verdicts,
    "archive": queries.archived_pages,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line."""
    parser = argparse.ArgumentParser(
        prog="python -m tallymill.llm", description=__doc__
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "data_dir", help="folder with the tables documents, labels, benchmark and pages"
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
