"""Run a job on a data directory, or list the available jobs."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, fields
from datetime import date

from landlattice.jobs import JOBS
from landlattice.operators.scenes import SceneFilter
from landlattice.session import build_session


def _add_scene_filter(subparser: argparse.ArgumentParser, default: SceneFilter) -> None:
    subparser.add_argument("--collections", nargs="+", help="default: %(default)s")
    subparser.add_argument(
        "--first-day",
        type=date.fromisoformat,
        help="yyyy-mm-dd in UTC; default: %(default)s",
    )
    subparser.add_argument(
        "--last-day", type=date.fromisoformat, help="included; default: %(default)s"
    )
    subparser.add_argument(
        "--max-cloud", type=float, help="percent, not included; default: %(default)s"
    )
    subparser.set_defaults(**asdict(default))


def _parser(jobs: Mapping[str, Callable], package: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=f"python -m {package}", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0].replace("%", "%%"), description=job_doc
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--save-to",
            help="write the result to this new Parquet folder instead of showing its first rows",
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            if isinstance(param.default, SceneFilter):
                _add_scene_filter(subparser, param.default)
            elif param.default is None or isinstance(param.default, (str, int, float)):
                arg_type = str if param.default is None else type(param.default)
                subparser.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    type=arg_type,
                    default=param.default,
                    help="default: %(default)s",
                )
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark=None,
    jobs: Mapping[str, Callable] = JOBS,
    package: str = __package__,
) -> None:
    options = vars(_parser(jobs, package).parse_args(argv))
    job = jobs[options.pop("job")]
    output_dir = options.pop("save_to")
    if "collections" in options:
        options["wanted"] = SceneFilter(
            **{field.name: options.pop(field.name) for field in fields(SceneFilter)}
        )
    result_df = job(spark or build_session(), **options)
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
