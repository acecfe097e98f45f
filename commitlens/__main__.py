"""Command line: ingest raw inputs, list the reports, run one or all of them.

    python -m commitlens ingest-dump --dump /raw/dump-json --out /data/snapshot
    python -m commitlens ingest-gazetteer --csv /raw/worldcitiespop.csv --out /data/snapshot
    python -m commitlens list
    python -m commitlens run language_popularity --data /data/snapshot --out /data/results/languages
    python -m commitlens suite --data /data/snapshot --out /data/results

``ingest-dump`` reads JSON Lines part files with the declared schema, writes
distinct records to ``accounts.parquet`` and malformed ones, with a reason, to
``accounts_quarantine``; ``ingest-gazetteer`` reads the headerless CSV by
position into ``world_cities.parquet``. ``run`` writes the report as Parquet to a folder that must not exist yet; ``suite`` runs every report into a
dated folder under ``--out`` and resumes unfinished ones when rerun.
"""

from __future__ import annotations

import argparse
import sys

from commitlens.catalog import REPORTS, describe
from commitlens.session import build_session, size_shuffles
from commitlens.sources.dump import split_dump
from commitlens.sources.gazetteer import scan_gazetteer
from commitlens.sources.tables import table_path


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="commitlens", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run one report and write it as Parquet")
    run.add_argument("report", choices=sorted(REPORTS))
    run.add_argument("--data", required=True, help="folder with accounts/world_cities/account_refresh tables")
    run.add_argument("--out", required=True, help="folder to write the result to")
    suite = sub.add_parser("suite", help="run every report into a dated folder, resuming after a stop")
    suite.add_argument("--data", required=True)
    suite.add_argument("--out", required=True)
    suite.add_argument("--date", default=None, help="run date label (default: today, UTC)")
    dump = sub.add_parser("ingest-dump", help="JSON Lines dump -> accounts.parquet (+ quarantine)")
    dump.add_argument("--dump", required=True)
    dump.add_argument("--out", required=True)
    cities = sub.add_parser("ingest-gazetteer", help="headerless gazetteer CSV -> world_cities.parquet")
    cities.add_argument("--csv", required=True)
    cities.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(REPORTS):
            print(f"{name}\t{describe(name)}")
        return 0
    spark = build_session("commitlens")
    if args.command == "ingest-dump":
        clean, quarantine = split_dump(spark, args.dump)
        clean.distinct().write.mode("error").parquet(table_path(args.out, "accounts"))
        quarantine.write.mode("error").json(f"{args.out.rstrip('/')}/accounts_quarantine")
        return 0
    if args.command == "ingest-gazetteer":
        scan_gazetteer(spark, args.csv).write.mode("error").parquet(table_path(args.out, "world_cities"))
        return 0
    size_shuffles(spark, args.data)
    if args.command == "run":
        REPORTS[args.report](spark, args.data).write.mode("error").parquet(args.out)
    else:
        from commitlens.plans.suite import run_suite

        run_suite(spark, args.data, args.out, args.date).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
