"""Run any job from the command line."""

import argparse
import inspect
import itertools
import json
import logging
import sys
from collections.abc import Mapping, Sequence

from curvewatch.jobs import (
    Job,
    all_jobs,
    bind_arguments,
    get_job_defaults,
    get_job_summary,
)
from curvewatch.plans.loading.store import open_store
from curvewatch.session import build_session
from curvewatch.sources.stored import store

STORE_PREFIX = "store:"


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build the parser for ``list``, ``describe`` and ``run``, plus ``questions`` if its job is available."""

    def resolve_job(name: str) -> Job:
        if name not in jobs:
            raise argparse.ArgumentTypeError(
                f"there is no job {name!r}; see the command 'list'"
            )
        return jobs[name]

    base_parser = argparse.ArgumentParser(add_help=False)
    base_parser.add_argument(
        "--input",
        required=True,
        help="folder of the raw datasets, catalog:DATABASE or store:FOLDER",
    )
    base_parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    base_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="result rows to print (default 20)",
    )
    param_kwargs = {"action": "append", "default": [], "type": _assignment}

    parser = argparse.ArgumentParser(
        prog="curvewatch", description="Epidemic analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    subparsers.add_parser(
        "describe", help="show what a job does and its parameters"
    ).add_argument("job", type=resolve_job)
    run_parser = subparsers.add_parser("run", parents=[base_parser], help="run one job")
    run_parser.add_argument("job", type=resolve_job)
    run_parser.add_argument("--output", help="folder to store the result in")
    run_parser.add_argument(
        "--param",
        metavar="NAME=VALUE",
        help="a parameter of the job, as JSON or plain text",
        **param_kwargs,
    )
    if "run_all_questions" not in jobs:
        return parser
    questions_parser = subparsers.add_parser(
        "questions",
        parents=[base_parser],
        help="answer the thirteen standard questions",
    )
    questions_parser.add_argument(
        "--output", required=True, help="folder for the answers; a rerun resumes there"
    )
    questions_parser.add_argument(
        "--param",
        metavar="QUESTION.NAME=VALUE",
        help="a parameter of one question",
        **param_kwargs,
    )
    questions_parser.set_defaults(job=jobs["run_all_questions"])
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run a CLI command and return its exit code. ``jobs`` defaults to all epidemic jobs."""
    jobs = jobs or all_jobs()
    parser = build_parser(jobs)
    options = parser.parse_args(argv)
    if options.command == "list":
        _list_jobs(jobs)
        return 0
    if options.command == "describe":
        _describe_job(options.job)
        return 0
    overrides = (
        _build_question_arguments(options.param)
        if options.command == "questions"
        else dict(options.param)
    )
    try:
        arguments = bind_arguments(options.job, overrides)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("curvewatch").setLevel(logging.INFO)
    try:
        _run(options, arguments)
    except (FileNotFoundError, ValueError) as error:
        print(f"curvewatch: {error}", file=sys.stderr)
        return 1
    return 0


def _run(options: argparse.Namespace, arguments: dict[str, object]) -> None:
    job = options.job
    spark = build_session(options.local)
    source = options.input
    if source.startswith(STORE_PREFIX):
        source = open_store(spark, source.removeprefix(STORE_PREFIX))
    if "output_dir" in inspect.signature(job).parameters:
        result_df = job(spark, source, output_dir=options.output, **arguments)
    else:
        result_df = job(spark, source, **arguments)
        if options.output:
            result_df = store(result_df, options.output, job.__name__)
    result_df.show(options.show, truncate=40)


def _assignment(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_question_arguments(
    assignments: Sequence[tuple[str, object]],
) -> dict[str, object]:
    parameters = {}
    for qualified_name, value in assignments:
        question, _, name = qualified_name.partition(".")
        parameters.setdefault(question, {})[name] = value
    return {"parameters": parameters}


def _list_jobs(jobs: Mapping[str, Job]) -> None:
    for module, module_jobs in itertools.groupby(
        jobs.values(), key=lambda job: job.__module__
    ):
        print(module)
        for job in module_jobs:
            print(f"  {job.__name__:<34}{get_job_summary(job)}")


def _describe_job(job: Job) -> None:
    print(f"{job.__module__}.{job.__name__}\n\n{inspect.getdoc(job)}\n")
    for name, default in get_job_defaults(job).items():
        print(f"  --param {name}={json.dumps(default)}")
