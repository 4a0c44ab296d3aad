"""Run a job or a query from the command line."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import date
from decimal import Decimal
from typing import Any, get_args, get_origin, get_type_hints

from millrace import catalog
from millrace.plans.carpet.planner import CarpetPlanner
from millrace.plans.exchange.plant import PLANT_INPUTS
from millrace.session import build_session
from millrace.sources.database import Database
from millrace.sources.relational import DatabaseTables
from millrace.sources.tables import Tables

# Tables and columns available in each type of database.
DATABASES = {"planner": CarpetPlanner.DATABASE_INPUTS, "plant": PLANT_INPUTS}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested command. Job exceptions propagate so the process exits non-zero."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _print_catalog()
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    if args.command == "query":
        result = catalog.queries()[args.name](build_session(args.master), args.data)
        if args.out:
            result.write.parquet(args.out)
        else:
            result.show()
        return
    job = catalog.jobs()[args.name]
    try:
        job_kwargs = _build_job_arguments(job, args.upstream, args.parameters)
    except (TypeError, ValueError) as error:
        parser.error(str(error))
    job(_open_tables(args), args.out, **job_kwargs)


def parse_json_value(value: Any, kind: Any) -> Any:
    """Convert parsed JSON to the type ``kind``; objects map to dataclasses or named tuples."""
    if get_origin(kind) is tuple and isinstance(value, list):
        return tuple(parse_json_value(item, get_args(kind)[0]) for item in value)
    if (is_dataclass(kind) or hasattr(kind, "_fields")) and isinstance(value, dict):
        fields = get_type_hints(kind)
        if unknown := set(value) - set(fields):
            raise ValueError(
                f"unknown parameters {sorted(unknown)}; there are {list(fields)}"
            )
        return kind(
            **{
                name: parse_json_value(item, fields[name])
                for name, item in value.items()
            }
        )
    allowed_types = (kind,) if get_origin(kind) is tuple else get_args(kind) or (kind,)
    if date in allowed_types and isinstance(value, str):
        return date.fromisoformat(value)
    if type(value) in allowed_types:
        return value
    if float in allowed_types and type(value) in (int, Decimal):
        return float(value)
    raise ValueError(f"{value!r} is not a {getattr(kind, '__name__', kind)}")


def _open_tables(args: argparse.Namespace) -> Tables:
    spark = build_session(args.master)
    if not args.database:
        return Tables(spark, args.data, args.inbox)
    database = Database(args.database)
    columns = DATABASES[args.holds]
    return DatabaseTables(
        spark, database, columns, folder=args.data, inbox_root=args.inbox
    )


def _build_job_arguments(
    job: Callable, upstream: str | None, parameters: str | None
) -> dict[str, Any]:
    job_kwargs = {}
    for name in list(inspect.signature(job).parameters)[2:]:
        if name == "parameters":
            parsed_json = json.loads(parameters or "{}", parse_float=Decimal)
            job_kwargs[name] = parse_json_value(parsed_json, get_type_hints(job)[name])
        elif upstream:
            job_kwargs[name] = upstream
        else:
            raise ValueError(f"{job.__name__} needs --upstream for its {name}")
    if parameters and "parameters" not in job_kwargs:
        raise ValueError(f"{job.__name__} takes no parameters")
    return job_kwargs


def _print_catalog() -> None:
    for title, functions in [("Jobs", catalog.jobs()), ("Queries", catalog.queries())]:
        print(f"{title}:")
        for name, function in functions.items():
            print(f"  {name:30} {inspect.getdoc(function).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="millrace", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name all jobs and queries")
    run = subparsers.add_parser("run", help="run a job")
    query = subparsers.add_parser("query", help="show or save one result")
    for subparser, names in [(run, catalog.jobs()), (query, catalog.queries())]:
        subparser.add_argument("name", choices=names, metavar="name")
        subparser.add_argument(
            "--data", required=True, help="the folder of the source tables"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
    run.add_argument(
        "--out", required=True, help="the folder that the job publishes to"
    )
    run.add_argument(
        "--inbox", help="the shared folder of hand-kept files; else their archive"
    )
    run.add_argument("--database", help="a JDBC URL from which to read tables instead")
    run.add_argument(
        "--holds", choices=DATABASES, default="planner", help="which tables those are"
    )
    run.add_argument(
        "--upstream", help="the folder that the preceding planner published to"
    )
    run.add_argument(
        "--parameters", help='a JSON object, such as {"today": "2026-01-23"}'
    )
    query.add_argument(
        "--out", help="a new folder for the result; else its first rows are shown"
    )
    return parser
