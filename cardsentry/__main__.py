"""Command line: run the daily load from an inbox folder, or one named job.

    python -m cardsentry daily --inbox DIR (--master DIR | --master-schema NAME) --warehouse DIR
                               [--report-dt TS] [--labels]
    python -m cardsentry job NAME --data DIR [--out DIR]

``daily`` lists the raw files in the inbox folder, loads the pending ones into the
warehouse and appends the report; run it again and it finds nothing pending.
``job`` runs one function of ``cardsentry.plans.jobs`` over a folder of feed
tables and prints its rows (or writes them as Parquet with ``--out``).
"""

from __future__ import annotations

import argparse
from datetime import datetime

from pyspark.sql import SparkSession

from cardsentry.plans import jobs
from cardsentry.plans.daily import process_deliveries
from cardsentry.plans.warehouse import Warehouse
from cardsentry.schemas import EVENT_LABELS
from cardsentry.session import configure
from cardsentry.sources.files import inbox_feeds


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cardsentry")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily", help="load pending deliveries of an inbox folder")
    daily.add_argument("--inbox", required=True)
    master = daily.add_mutually_exclusive_group(required=True)
    master.add_argument("--master", help="folder with bank_* Parquet tables")
    master.add_argument("--master-schema", help="catalog schema with the bank_* tables")
    daily.add_argument("--labels", action="store_true", help="name the rules in words, not codes")
    daily.add_argument("--warehouse", required=True)
    daily.add_argument("--report-dt", default=datetime.now().strftime("%Y-%m-%d %H:%M:%S"))
    job = sub.add_parser("job", help="run one job over a folder of feed tables")
    job.add_argument("name")
    job.add_argument("--data", required=True)
    job.add_argument("--out")
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName("cardsentry").getOrCreate())
    if args.command == "daily":
        wh = Warehouse(spark, args.warehouse)
        feeds = inbox_feeds(spark, args.inbox, args.master, wh.read("ledger"), args.master_schema)
        outcome = process_deliveries(spark, wh, feeds, report_dt=args.report_dt, labels=EVENT_LABELS if args.labels else None)
        print("nothing pending" if not outcome.processed else f"report rows appended: {outcome.report.count()}")
    else:
        df = getattr(jobs, args.name)(spark, args.data)
        if args.out:
            df.write.mode("error").parquet(args.out)
        else:
            df.show(50, truncate=False)


if __name__ == "__main__":
    main()
