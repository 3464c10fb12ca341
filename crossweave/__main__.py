"""CLI entry point for the linkage job. Run `python -m crossweave`, or pass this file to `spark-submit`."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from crossweave.functions.csv import DELIMITERS
from crossweave.plans.linking import run_linkage
from crossweave.settings import build_session
from crossweave.sources.delivered import CsvOptions
from crossweave.sources.registries import EXPORTED
from crossweave.sources.tables import REGISTRIES, InputError


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="crossweave",
        description="Map every entso unit to a platts unit and a gppd plant.",
    )
    for layout in REGISTRIES:
        parser.add_argument(
            f"--{layout.name}",
            required=True,
            help="a Parquet table, a CSV file or a folder of them",
        )
    parser.add_argument(
        "--output",
        required=True,
        help="where the CSV crosswalk goes; replaces an earlier one",
    )
    parser.add_argument(
        "--fuzzy",
        nargs="?",
        const="sequential",
        default=False,
        choices=["sequential", "snapshot"],
        help="first rewrite the targets' plant names to the anchor's spelling",
    )
    parser.add_argument(
        "--verbose",
        action="store_true",
        help="log the rows loaded and the units left unmapped",
    )
    parser.add_argument(
        "--single-file",
        action="store_true",
        help="write one file in the anchor's order",
    )
    parser.add_argument(
        "--literal",
        action="store_true",
        help="take _ and %% in names as ordinary characters",
    )
    parser.add_argument(
        "--case",
        choices=["ascii", "unicode"],
        default="ascii",
        help="in which letters to ignore case",
    )
    parser.add_argument(
        "--strict", action="store_true", help="fail on a malformed CSV line"
    )
    parser.add_argument(
        "--multiline", action="store_true", help="let quoted CSV cells hold line breaks"
    )
    parser.add_argument(
        "--delimiter",
        choices=DELIMITERS,
        default=",",
        metavar="CHARACTER",
        help="parts CSV cells",
    )
    parser.add_argument(
        "--order-column",
        help="a CSV column of whole numbers that says which record comes first",
    )
    parser.add_argument(
        "--exported",
        action="append",
        default=[],
        choices=[layout.name for layout in REGISTRIES],
        help="read this registry as an export of this library, whatever the other switches say",
    )
    parser.add_argument(
        "--master",
        help="a Spark master such as local[8], unless spark-submit names one",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job and return its exit code: 1 if an input is missing or invalid, or the output can't be overwritten."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("crossweave").setLevel(logging.INFO)
    csv_options = CsvOptions(
        args.strict,
        multiline=args.multiline,
        delimiter=args.delimiter,
        order_column=args.order_column,
    )
    try:
        run_linkage(
            build_session(args.master),
            args.entso,
            args.platts,
            args.gppd,
            args.output,
            args.fuzzy,
            args.verbose,
            wildcards=not args.literal,
            case=args.case,
            single_file=args.single_file,
            csv={
                layout.name: EXPORTED if layout.name in args.exported else csv_options
                for layout in REGISTRIES
            },
        )
    except (InputError, FileExistsError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
