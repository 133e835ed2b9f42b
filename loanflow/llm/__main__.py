"""Run a text job: ``python -m loanflow.llm <job> <input_dir> <output_dir>``."""

import argparse
import inspect
import json
from collections.abc import Sequence

from loanflow.llm import jobs
from loanflow.session import create_session
from loanflow.sources.storage import replace_table

# Argument type and help text for each job parameter that follows the input directory.
_OPTIONS = {
    "weights": (
        json.loads,
        'weight of each source as JSON, such as {"books": 1, "web": 3}',
    ),
    "epochs": (float, "size of the mix as a multiple of the corpus"),
    "size": (
        str,
        "column that shares are measured in, such as n_chars; else in documents",
    ),
    "seed": (int, "another seed draws another mix"),
    "findings": (str, "Parquet table with value, before, after, path and is_secret"),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="loanflow.llm", description="Prepare training text."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for job_name in jobs.__all__:
        job = getattr(jobs, job_name)
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job_name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "input_dir", help="folder of documents, labels and benchmark"
        )
        subparser.add_argument("output_dir", help="folder for the result")
        for option in list(inspect.signature(job).parameters)[2:]:
            arg_type, help_text = _OPTIONS[option]
            subparser.add_argument(
                f"--{option}", type=arg_type, help=help_text, default=argparse.SUPPRESS
            )
    options = vars(parser.parse_args(argv))
    job_name = options.pop("job")
    output_dir = options.pop("output_dir")
    result_df = getattr(jobs, job_name)(
        create_session(f"loanflow {job_name}"), **options
    )
    replace_table(result_df, output_dir, job_name).show(10)


if __name__ == "__main__":
    main()
