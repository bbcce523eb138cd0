"""Command line for the batch jobs, for ``spark-submit`` or ``python -m adtally``.

Examples::

    python -m adtally ctr-report /logs/2024/03 /reports/ctr --lenient
    python -m adtally daily-report /logs /reports/daily --run-date 2024-03-16
    python -m adtally rank-days /logs /reports/ranked --counts /work/daycounts
    python -m adtally word-count /books /out/words
    python -m adtally word-count-space /books /out/tuples
    python -m adtally export-sequence /tables/keyed_texts.parquet /out/seq
    python -m adtally ingest /tables/ad_log.parquet /warehouse/events /warehouse/quarantine

Every command exits with a non-zero status when its job fails, so a
scheduler never runs a later stage after a failed one.
"""

from __future__ import annotations

import argparse
import json
import sys

from adtally.operators import ads
from adtally.plans import jobs
from adtally.session import build_session
from adtally.sources.paths import check_output
from adtally.sources.sinks import write_sequence_file
from adtally.sources.text import read_lines


def _mode(args) -> str:
    return "overwrite" if args.overwrite else "errorifexists"


def _malformed(args) -> str:
    return "drop" if args.lenient else "fail"


def ctr_report(spark, args) -> dict:
    return jobs.ctr_report_job(spark, args.inputs, args.output, mode=_mode(args),
                               on_malformed=_malformed(args), glob=args.glob,
                               key_ordered=args.key_ordered)


def daily_report(spark, args) -> dict:
    check_output(spark, args.inputs, args.output)
    events = ads.parse_log(read_lines(spark, args.inputs, glob=args.glob, keep_cr=True),
                           on_malformed=_malformed(args), keep=[])
    return {"day": jobs.daily_report_job(events, args.output, args.run_date)}


def rank_days(spark, args) -> dict:
    for out in (args.counts, args.output):
        check_output(spark, args.inputs, out)
    events = ads.parse_log(read_lines(spark, args.inputs, glob=args.glob, keep_cr=True),
                           on_malformed=_malformed(args), keep=[])
    jobs.daily_ranking_job(events, args.counts, args.output, ascending=args.ascending,
                           mode=_mode(args))
    return {}


def word_count(spark, args) -> dict:
    jobs.word_count_job(spark, args.inputs, args.output, mode="overwrite", glob=args.glob)
    return {}


def word_count_space(spark, args) -> dict:
    jobs.word_count_space_job(spark, args.inputs, args.output, mode=_mode(args))
    return {}


def export_sequence(spark, args) -> dict:
    check_output(spark, [args.table], args.output)
    rejected = write_sequence_file(spark.read.parquet(args.table), args.output, args.key, args.value)
    if args.rejects:
        rejected.write.mode(_mode(args)).parquet(args.rejects)
    return {}


def ingest(spark, args) -> dict:
    jobs.ingest_ad_log(spark.read.parquet(args.table).select("src_file", "offset", "line"),
                       args.output, args.quarantine)
    return {}


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="adtally", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)

    def files(cmd):
        c = sub.add_parser(cmd)
        c.add_argument("inputs", nargs="+", help="input files or folders")
        c.add_argument("output")
        c.add_argument("--glob", help="only read files whose names match this pattern")
        c.add_argument("--overwrite", action="store_true", help="replace earlier output")
        c.add_argument("--lenient", action="store_true", help="set malformed lines aside")
        return c

    c = files("ctr-report")
    c.add_argument("--key-ordered", action="store_true", help="one file in area, day order")
    c.set_defaults(run=ctr_report)
    c = files("daily-report")
    c.add_argument("--run-date", required=True, help="reports the day before this date")
    c.set_defaults(run=daily_report)
    c = files("rank-days")
    c.add_argument("--counts", required=True, help="where the first stage saves day counts")
    c.add_argument("--ascending", action="store_true")
    c.set_defaults(run=rank_days)
    files("word-count").set_defaults(run=word_count)
    files("word-count-space").set_defaults(run=word_count_space)

    c = sub.add_parser("export-sequence")
    c.add_argument("table")
    c.add_argument("output")
    c.add_argument("--key", default="key")
    c.add_argument("--value", default="value")
    c.add_argument("--rejects", help="where to keep rows that cannot be written")
    c.add_argument("--overwrite", action="store_true")
    c.set_defaults(run=export_sequence)

    c = sub.add_parser("ingest")
    c.add_argument("table", help="Parquet table of (src_file, offset, line)")
    c.add_argument("output")
    c.add_argument("quarantine")
    c.set_defaults(run=ingest)
    return p


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = build_session(f"adtally-{args.command}")
    result = args.run(spark, args)
    print(json.dumps(result, default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
