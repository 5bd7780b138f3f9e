"""Command-line interface for the corpus jobs: `python -m doorward.llm JOB --input FOLDER --result FOLDER`."""

import argparse
import inspect
from collections.abc import Sequence

from doorward.llm import jobs
from doorward.session import build_session

JOBS = {
    name: function
    for name, function in inspect.getmembers(jobs, inspect.isfunction)
    if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    and function is not jobs.read_documents
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="doorward.llm", description="Prepare a text corpus for training."
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--input",
        required=True,
        help="folder with documents.parquet or embeddings.parquet",
    )
    parser.add_argument("--result", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(f"doorward {args.job}"), args.input).write.parquet(
        args.result
    )


if __name__ == "__main__":
    main()
