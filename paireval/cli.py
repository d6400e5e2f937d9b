"""Command-line interface. Each job is a subcommand whose keyword arguments become options."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, fields, is_dataclass, replace
from pathlib import Path
from typing import Any, get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from paireval import streaming
from paireval.plans import datasets, results, runs, scoring, training, uploads
from paireval.plans.importing import add_corpus, add_uploads
from paireval.session import build_session, describe_environment
from paireval.sources.releases import Release
from paireval.sources.tables import SCHEMAS, Tables
from paireval.storage import write_json_file

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    "add_corpus": add_corpus,
    "add_uploads": add_uploads,
    **{
        name: getattr(package, name)
        for package in (datasets, uploads, scoring, results, runs, training, streaming)
        for name in package.__all__
    },
}

# SQL predicate per job. The command exits with status 1 if any result row matches.
_FAILURE_CONDITIONS = {
    "verify_data": "NOT passed",
    "audit_corpus_files": "status <> 'ok'",
    "evaluate_benchmark_test": "status <> 'ok'",
    "evaluate_all_splits": "n_rejected > 0 OR NOT script_ok",
    "evaluate_corpus_files": "reason IS NOT NULL",
    "evaluate_native_files": "n_unmapped > 0",
    "predict_both_sets": "n_unmapped > 0",
    "publish_evidence": "NOT gate_passed",
    "publish_results": "failure IS NOT NULL",
    "republish_results": "failure IS NOT NULL",
    "reproduce_end_to_end": "NOT gate_passed",
}

_RELEASE_HELP = (
    "write a new release in the output folder, and publish it only if the job finishes"
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and return the exit code: 0 for success, 1 for failed checks, 2 for bad input."""
    args = vars(_build_parser().parse_args(argv))
    job_name, data_dir = args["job"], args["data_dir"]
    try:
        options = _build_job_arguments(
            JOBS[job_name], {**_read_config(args.get("config")), **args}
        )
        spark = build_session()
        Tables(spark, data_dir).check_columns(*SCHEMAS)
        if "as_release" not in args:
            result_df = _run_job(spark, job_name, data_dir, options)
        elif not options.get("out_dir"):
            raise ValueError("--as-release needs --out-dir")
        else:
            with Release(spark, options["out_dir"]) as release:
                result_df = _run_job(
                    spark, job_name, data_dir, {**options, "out_dir": release.folder}
                )
        if "save_result" in args:
            result_df.write.parquet(args["save_result"])
            result_df = spark.read.parquet(args["save_result"])
    except (ValueError, FileNotFoundError, FileExistsError, AnalysisException) as error:
        print(f"{job_name}: {error}", file=sys.stderr)
        return 2
    result_df.show(args["show"], truncate=40)
    if job_name in _FAILURE_CONDITIONS and (
        n_failures := result_df.where(_FAILURE_CONDITIONS[job_name]).count()
    ):
        print(
            f"{job_name}: failed, with {n_failures} rows where {_FAILURE_CONDITIONS[job_name]}",
            file=sys.stderr,
        )
        return 1
    return 0


def _run_job(
    spark: SparkSession, job_name: str, data_dir: str, options: Mapping[str, Any]
) -> DataFrame:
    result_df = JOBS[job_name](spark, data_dir, **options)
    if out_dir := options.get("out_dir"):
        serialised_options = {
            key: asdict(v) if is_dataclass(v) else v for key, v in options.items()
        }
        invocation = {
            "job": job_name,
            "data_dir": data_dir,
            **serialised_options,
            **describe_environment(spark),
        }
        write_json_file(spark, f"{out_dir}/invocation.json", invocation)
    return result_df


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "paireval", description="Check and evaluate sentence pairs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        summary = inspect.getdoc(job).partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=inspect.getdoc(job),
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument("data_dir", help="the folder that holds the tables")
        subparser.add_argument(
            "--config", help="a JSON or YAML file of options; flags override it"
        )
        subparser.add_argument(
            "--save-result", help="a new folder for the result, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=30, help="how many result rows to print"
        )
        if "out_dir" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--as-release", action="store_true", help=_RELEASE_HELP
            )
        for option, annotation, default in _iter_job_options(job):
            flag = f"--{option.replace('_', '-')}"
            subparser.add_argument(
                flag, dest=option, **_get_argparse_kwargs(annotation, default)
            )
    return parser


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the Spark session and the data directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def _iter_job_options(job: Job) -> Iterator[tuple[str, Any, Any]]:
    """Yield each option's name, type and default. Settings dataclasses yield one per field."""
    for parameter in _get_job_parameters(job):
        if not is_dataclass(settings := parameter.default):
            yield parameter.name, parameter.annotation, parameter.default
            continue
        for field in fields(settings):
            yield f"{parameter.name}.{field.name}", field.type, getattr(
                settings, field.name
            )


def _get_argparse_kwargs(annotation: Any, default: Any) -> dict[str, Any]:
    if annotation is bool:
        return {"action": "store_true"}
    types = get_args(annotation) or (annotation,)
    required = default is inspect.Parameter.empty
    return {
        "type": next(
            candidate for candidate in (int, float, str) if candidate in types
        ),
        "nargs": "+" if get_origin(annotation) is Sequence else None,
        "required": required,
        "metavar": "VALUE",
        "help": None if required or default is None else f"default: {default}",
    }


def _build_job_arguments(job: Job, options: Mapping[str, Any]) -> dict[str, Any]:
    kwargs = {}
    for parameter in _get_job_parameters(job):
        if is_dataclass(parameter.default):
            prefix = f"{parameter.name}."
            overrides = {
                k.removeprefix(prefix): v
                for k, v in options.items()
                if k.startswith(prefix)
            }
            kwargs[parameter.name] = replace(parameter.default, **overrides)
        elif parameter.name in options:
            kwargs[parameter.name] = options[parameter.name]
    return kwargs


def _read_config(path: str | None) -> dict[str, Any]:
    """Load options from a JSON or YAML file. Jobs can share a file; each uses its own options."""
    if path is None:
        return {}
    text = Path(path).read_text(encoding="utf-8")
    if path.endswith(".json"):
        config = json.loads(text)
    else:
        import yaml

        config = yaml.safe_load(text) or {}
    options = {}
    for name, value in config.items():
        is_nested = isinstance(value, dict)
        options.update(
            {f"{name}.{k}": v for k, v in value.items()} if is_nested else {name: value}
        )
    known_options = {
        option for job in JOBS.values() for option, _, _ in _iter_job_options(job)
    }
    if unknown_options := sorted(set(options) - known_options):
        raise ValueError(f"{path} has options that no job takes: {unknown_options}")
    return options
