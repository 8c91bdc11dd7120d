"""Command-line interface that runs a corpus job and writes its full result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from scorefold.llm import jobs
from scorefold.session import build_session

_JOBS = {
    "quality-rules": jobs.check_quality_rules,
    "quality-classifier": jobs.predict_quality,
    "language-id": jobs.predict_languages,
    "url-filter": jobs.judge_urls,
    "licenses": jobs.scan_files,
    "line-dedup": jobs.deduplicate_lines,
    "simhash": jobs.group_near_copies,
    "embedding-dedup": jobs.group_near_embeddings,
    "byte-pairs": jobs.encode_documents,
    "packing": jobs.pack_documents,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested job."""
    parser = argparse.ArgumentParser(
        prog="scorefold.llm", description="Prepare a text corpus on Spark."
    )
    parser.add_argument("job", choices=_JOBS)
    parser.add_argument(
        "--input", required=True, metavar="FOLDER", help="folder of the input tables"
    )
    parser.add_argument(
        "--output", required=True, metavar="FOLDER", help="new folder for the result"
    )
    args = parser.parse_args(argv)
    _JOBS[args.job](build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
