"""The `list` and `run` commands. Each job's CLI options are generated from its signature."""

import argparse
import inspect
from collections.abc import Mapping, Sequence
from datetime import timedelta

from quotewell.cli import values
from quotewell.jobs.catalog import JOB_MODULES, Job, get_all_jobs, get_module_jobs
from quotewell.plans.analysis import Horizons
from quotewell.session import build_session
from quotewell.sources.json_lines import write_records

_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    str | None: {},
    int: {"type": int},
    float: {"type": float},
    timedelta: {"type": values.duration, "metavar": "DURATION"},
    Horizons: {"type": values.horizons, "metavar": "1h,24h,7d"},
    Sequence[str] | None: {"nargs": "+"},
    Mapping[str, str] | None: {"type": values.properties_file, "metavar": "FILE"},
}


def list_jobs(_: argparse.Namespace) -> None:
    for module in JOB_MODULES:
        print(f"\n{_get_docstring_summary(module)}")
        for name, job in get_module_jobs(module).items():
            print(f"  {name:32}{_get_docstring_summary(job)}")


def add_arguments(parser: argparse.ArgumentParser) -> None:
    add_job_subparsers(parser, get_all_jobs())


def add_job_subparsers(
    parser: argparse.ArgumentParser, jobs_by_name: Mapping[str, Job]
) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs_by_name.items():
        job_parser = subparsers.add_parser(name, description=inspect.getdoc(job))
        job_parser.set_defaults(command=_run_job, job=job)
        job_parser.add_argument(
            "--data", required=True, metavar="FOLDER", help="where the input tables lie"
        )
        job_parser.add_argument(
            "--save", metavar="FOLDER", help="write the result to this new folder"
        )
        job_parser.add_argument(
            "--format",
            choices=["parquet", "json"],
            default="parquet",
            help="the format for --save",
        )
        job_parser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="without --save, the rows to print",
        )
        for parameter in _get_job_parameters(job):
            flag = f"--{parameter.name.replace('_', '-')}"
            job_parser.add_argument(
                flag,
                default=parameter.default,
                **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
            )


def _run_job(options: argparse.Namespace) -> None:
    job_kwargs = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_job_parameters(options.job)
    }
    result = options.job(build_session(), options.data, **job_kwargs)
    if options.save is None:
        result.show(options.show, truncate=60)
    elif options.format == "json":
        write_records(result, options.save)
    else:
        result.write.parquet(options.save)


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the session and the data directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def _get_docstring_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]
