"""Command-line interface for the corpus jobs: ``python -m paireval.llm JOB DATA_DIR OUT_DIR``."""

import argparse
import inspect
from collections.abc import Sequence

from paireval.llm import jobs
from paireval.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, writing its rows to ``OUT_DIR/result`` and any files to ``OUT_DIR/files``."""
    parser = argparse.ArgumentParser(
        "paireval.llm", description="Prepare a training corpus."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name in jobs.__all__:
        description = inspect.getdoc(getattr(jobs, name))
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder that holds the tables")
        subparser.add_argument("out_dir", help="a new folder for the result")
    args = parser.parse_args(argv)

    job = getattr(jobs, args.job)
    writes_files = "out_dir" in inspect.signature(job).parameters
    options = {"out_dir": f"{args.out_dir}/files"} if writes_files else {}
    job(build_session(), args.data_dir, **options).write.parquet(
        f"{args.out_dir}/result"
    )


if __name__ == "__main__":
    main()
