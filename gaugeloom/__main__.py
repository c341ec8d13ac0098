"""Run a job from the command line: python -m gaugeloom JOB DATA_DIR [options]."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from typing import Any

from gaugeloom.catalog import jobs
from gaugeloom.domain import ARCHIVES, STUDY_SCOPE, Scope
from gaugeloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = jobs()[args.job]
    try:
        job_kwargs = _build_job_kwargs(job, args)
        inspect.signature(job).bind_partial(**job_kwargs)
    except (TypeError, ValueError) as error:
        parser.error(f"{args.job}: {error}")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("gaugeloom").setLevel(logging.INFO)
    result_df = job(build_session(), args.data_dir, **job_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.rows)


def _build_parser() -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name}: {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs().items()
    )
    parser = argparse.ArgumentParser(
        "gaugeloom",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs(), metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder of input tables"
    )
    parser.add_argument(
        "--out", help="the folder for the job's own tables; give it again to resume"
    )
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=20,
        help="how many rows to print if the result is not saved",
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="any other option of the job",
    )
    scope_group = parser.add_argument_group("scope")
    scope_group.add_argument("--archive", choices=ARCHIVES)
    scope_group.add_argument("--stations", nargs="+", type=int, metavar="ID")
    scope_group.add_argument("--exclude", nargs="+", type=int, metavar="ID")
    scope_group.add_argument("--date-from", metavar="YYYY-MM-DD")
    scope_group.add_argument("--date-to", metavar="YYYY-MM-DD")
    scope_group.add_argument("--measures", nargs="+", metavar="NAME")
    return parser


def _build_job_kwargs(job: Callable, args: argparse.Namespace) -> dict[str, Any]:
    """Build the job's keyword arguments. Scope flags override only the matching fields of its default scope."""
    job_kwargs = {
        name: _parse_value(text)
        for name, _, text in (setting.partition("=") for setting in args.set)
    }
    if args.out:
        job_kwargs["out"] = args.out
    if scope_overrides := {
        field.name: value
        for field in fields(Scope)
        if (value := getattr(args, field.name))
    }:
        scope_param = inspect.signature(job).parameters.get("scope")
        job_kwargs["scope"] = replace(
            scope_param.default if scope_param else STUDY_SCOPE, **scope_overrides
        )
    return job_kwargs


def _parse_value(text: str) -> Any:
    """Parse a value as JSON, falling back to the raw string."""
    try:
        return json.loads(text)
    except ValueError:
        return text


if __name__ == "__main__":
    main()
