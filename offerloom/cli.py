"""Command-line interface: ``python -m offerloom JOB --input DIR --output DIR``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from difflib import get_close_matches

from pyspark.sql import DataFrame, SparkSession

from offerloom.plans import (
    assessment,
    exploration,
    ingestion,
    live,
    onboarding,
    preparation,
    quality,
    recommendation,
    serving,
    similarity,
    streams,
    training,
)
from offerloom.session import build_session
from offerloom.settings import Settings, load_settings
from offerloom.sources.store import Store
from offerloom.sources.validation import InvalidInput

JOB_MODULES = (
    ingestion,
    quality,
    preparation,
    exploration,
    similarity,
    recommendation,
    onboarding,
    serving,
    training,
    assessment,
    live,
    streams,
)
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def run_job(
    spark: SparkSession, name: str, input_dir: str, output_dir: str, settings: Settings
) -> DataFrame:
    """Run a job. If it takes no ``output_dir``, write its result under the job's name."""
    job = JOBS[name]
    job_params = inspect.signature(job).parameters
    kwargs = {"output_dir": output_dir, "settings": settings}
    result = job(
        spark, input_dir, **{key: kwargs[key] for key in kwargs if key in job_params}
    )
    return (
        result
        if "output_dir" in job_params
        else Store(spark, output_dir).write(name, result)
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.job not in JOBS:
        closest = get_close_matches(args.job, JOBS, n=1, cutoff=0)[0]
        parser.error(f"there is no job {args.job}; did you mean {closest}?")
    try:
        settings = load_settings(args.config, args.overrides)
    except (OSError, ValueError) as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("offerloom").setLevel(logging.INFO)
    spark = build_session(f"offerloom {args.job}")
    try:
        run_job(spark, args.job, args.input, args.output, settings).show()
    except (FileNotFoundError, InvalidInput) as error:
        parser.exit(1, f"offerloom: {error}\n")


def _parser() -> argparse.ArgumentParser:
    job_help = [
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    ]
    parser = argparse.ArgumentParser(
        prog="offerloom",
        description="Recommend financial products to small businesses.",
        epilog="\n".join(["jobs:", *job_help]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", metavar="JOB", help="one of the jobs below")
    parser.add_argument(
        "--input", required=True, help="folder that holds the input tables"
    )
    parser.add_argument(
        "--output", required=True, help="folder for results, models and state"
    )
    parser.add_argument("--config", help="TOML file with settings")
    parser.add_argument(
        "--set",
        dest="overrides",
        action="append",
        default=[],
        metavar="SECTION.KEY=VALUE",
        help="override one setting, in TOML syntax",
    )
    parser.add_argument(
        "--no-register",
        dest="overrides",
        action="append_const",
        const="registry.register=false",
        help="make train_and_register stop after the cross-validation",
    )
    parser.add_argument(
        "--metric",
        dest="overrides",
        action="append",
        type='registry.metric="{}"'.format,
        metavar="NAME",
        help="choose champions by rmse (the default) or mae; algorithms always compete by rmse",
    )
    parser.add_argument(
        "--higher-is-better",
        dest="overrides",
        action="append_const",
        const="registry.lower_is_better=false",
        help="choose champions by the highest value of the metric",
    )
    return parser
