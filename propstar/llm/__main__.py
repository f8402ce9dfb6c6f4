"""Run a corpus job over a folder of tables: ``python -m propstar.llm <job> --data <folder>``."""

import argparse
import inspect
from collections.abc import Sequence

from propstar.llm import jobs
from propstar.runtime import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.near_duplicates,
        jobs.near_duplicate_pairs,
        jobs.document_fingerprints,
        jobs.quality_verdicts,
        jobs.quality_scores,
        jobs.toxicity_scores,
        jobs.secret_findings,
        jobs.sentence_piece_round_trips,
        jobs.packed_pieces,
        jobs.sharded_tokens,
        jobs.archived_pages,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and show or save its result."""
    job_help = "\n".join(
        f"{name:27} {inspect.getdoc(job).splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        "propstar.llm", epilog=job_help, formatter_class=argparse.RawTextHelpFormatter
    )
    parser.add_argument("job", choices=JOBS, metavar="job", help="one of those below")
    parser.add_argument(
        "--data",
        required=True,
        help="folder with the tables documents, labels and pages",
    )
    parser.add_argument(
        "--output", help="new folder for the files of sharded_tokens or archived_pages"
    )
    parser.add_argument(
        "--save",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    if args.output and "output" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} takes no --output; use --save to keep its result.")

    result = job(
        build_session(), args.data, **({"output": args.output} if args.output else {})
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
