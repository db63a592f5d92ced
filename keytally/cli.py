"""Command line: run a job on a folder and report the outcome as an exit code.

    python -m keytally count INPUT OUTPUT [--single-file] [--positions 6,7]
                                          [--separator '*'] [--delimiter ,]
                                          [--min-fields 8] [--pattern '*.gz']
    python -m keytally sum INPUT OUTPUT [--weight-position 3]
    python -m keytally merge OUTPUT RESULT_FOLDER [RESULT_FOLDER ...]
    python -m keytally update OUTPUT INPUT RESULT_FOLDER [RESULT_FOLDER ...]
    python -m keytally by-day INPUT OUTPUT
    python -m keytally quarantine INPUT OUTPUT QUARANTINE [--min-fields 8]
    python -m keytally distinct INPUT OUTPUT
    python -m keytally compact INPUT OUTPUT
    python -m keytally sample INPUT OUTPUT [--lines 10]
    python -m keytally load INPUT TABLE
    python -m keytally compare OLD_RESULT NEW_RESULT

Exit code 0 when the output was written, 1 when the job failed (short
record, malformed result line, missing input, existing output). ``compare``
gives 0 for results that agree and 2 for results that differ.
"""

from __future__ import annotations

import argparse
import sys

from keytally.errors import reraise_job_errors


def _positions(text: str) -> tuple[int, ...]:
    return tuple(int(p) for p in text.split(",") if p.strip())


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="keytally")
    sub = parser.add_subparsers(dest="command", required=True)

    count = sub.add_parser("count", help="count lines per composite key")
    count.add_argument("input")
    count.add_argument("output")
    count.add_argument("--single-file", action="store_true")
    count.add_argument("--positions", type=_positions, default=(6, 7))
    count.add_argument("--separator", default="*")
    count.add_argument("--delimiter", default=",")
    count.add_argument("--min-fields", type=int, default=None)
    count.add_argument("--pattern", default=None)

    total = sub.add_parser("sum", help="sum an integer field per composite key")
    total.add_argument("input")
    total.add_argument("output")
    total.add_argument("--weight-position", type=int, default=3)

    merge = sub.add_parser("merge", help="merge key TAB count result folders")
    merge.add_argument("output")
    merge.add_argument("results", nargs="+")

    update = sub.add_parser("update", help="add a record folder's counts to earlier totals")
    update.add_argument("output")
    update.add_argument("input")
    update.add_argument("results", nargs="+")

    by_day = sub.add_parser("by-day", help="one count per dt=YYYY-MM-DD folder")
    by_day.add_argument("input")
    by_day.add_argument("output")

    quarantine = sub.add_parser("quarantine",
                                help="count good lines, set short lines aside instead of failing")
    quarantine.add_argument("input")
    quarantine.add_argument("output")
    quarantine.add_argument("quarantine")
    quarantine.add_argument("--min-fields", type=int, default=8)

    for name, purpose in (("distinct", "copy a record folder without resent lines"),
                          ("compact", "rewrite a record folder as few large files"),
                          ("sample", "write a folder with a few lines of every key"),
                          ("load", "load a record folder into a typed table")):
        rewrite = sub.add_parser(name, help=purpose)
        rewrite.add_argument("input")
        rewrite.add_argument("output")
        if name == "sample":
            rewrite.add_argument("--lines", type=int, default=10)

    compare = sub.add_parser("compare", help="list the keys on which two results differ")
    compare.add_argument("old")
    compare.add_argument("new")
    return parser


def run(spark, args: argparse.Namespace) -> int:
    """Run the command and return its exit code; the rows a job keeps for its caller are released."""
    if args.command == "compare":
        return _compare(spark, args.old, args.new)
    result = _dispatch(spark, args)
    if result is not None:
        result.unpersist()
    return 0


def _compare(spark, old: str, new: str) -> int:
    """Print the first differences between two results."""
    from keytally.plans.results import compare_count_results

    found = compare_count_results(spark, old, new)
    if not found.agree:
        found.differences.show(50, truncate=False)
    found.differences.unpersist()
    return 0 if found.agree else 2


def _dispatch(spark, args: argparse.Namespace):
    from keytally.plans import counts, days, folders, results

    if args.command == "count":
        return counts.count_field_pairs(
            spark, args.input, args.output, single_file=args.single_file,
            positions=args.positions, separator=args.separator,
            delimiter=args.delimiter, min_fields=args.min_fields, pattern=args.pattern)
    if args.command == "sum":
        return counts.sum_field_pairs(spark, args.input, args.output,
                                      weight_position=args.weight_position)
    if args.command == "merge":
        return results.merge_count_outputs(spark, args.results, args.output)
    if args.command == "update":
        return results.incremental_update(spark, args.results, args.input, args.output)
    if args.command == "by-day":
        return days.count_field_pairs_by_day(spark, args.input, args.output)
    if args.command == "quarantine":
        return counts.count_quarantined(spark, args.input, args.output, args.quarantine,
                                        min_fields=args.min_fields)
    if args.command == "distinct":
        return folders.remove_resent_lines(spark, args.input, args.output)
    if args.command == "compact":
        return folders.compact_record_folder(spark, args.input, args.output)
    if args.command == "sample":
        return folders.sample_lines_per_key(spark, args.input, args.output, args.lines)
    if args.command == "load":
        return folders.load_product_records(spark, args.input, args.output)
    return None


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"keytally-{args.command}").getOrCreate()
    try:
        with reraise_job_errors():
            return run(spark, args)
    except Exception as exc:  # the outcome is reported as the exit code
        print(f"keytally {args.command} failed: {exc}", file=sys.stderr)
        return 1
