"""Work on lasting tables from the command line.

    python -m telemetron.operate TABLES reset
    python -m telemetron.operate TABLES ingest --messages FOLDER [--until-stopped]
    python -m telemetron.operate TABLES ingest --logs FOLDER [--until-stopped]
    python -m telemetron.operate TABLES compact
    python -m telemetron.operate TABLES roll-up [--units hour day]
    python -m telemetron.operate TABLES fetch GRANULARITY --output FOLDER

TABLES is a folder that all stages share.  ``--messages`` names a folder of
Parquet files, ``--logs`` one of message logs.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from telemetron import session
from telemetron.functions import timefn
from telemetron.plans import readings_store
from telemetron.plans.lasting import TelemetryTables
from telemetron.sources import message_log
from telemetron.streaming.jobs import message_stream


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="telemetron.operate", description=__doc__.split("\n\n")[0])
    parser.add_argument("tables", help="folder of the lasting tables")
    stages = parser.add_subparsers(dest="stage", required=True)
    stages.add_parser("reset", help="make the tables empty")
    ingest = stages.add_parser("ingest", help="append the readings of a message stream")
    source = ingest.add_mutually_exclusive_group(required=True)
    source.add_argument("--messages", help="folder of Parquet files with messages")
    source.add_argument("--logs", help="folder of message logs")
    ingest.add_argument("--until-stopped", action="store_true", help="wait for new messages instead of ending")
    stages.add_parser("compact", help="merge small appends")
    roll_up = stages.add_parser("roll-up", help="replace rollups by those of the stored readings")
    roll_up.add_argument("--units", nargs="+", default=list(timefn.STANDARD_UNITS))
    fetch = stages.add_parser("fetch", help="write the API records of one granularity as JSON lines")
    fetch.add_argument("granularity")
    fetch.add_argument("--output", required=True, help="new folder")
    return parser


def main(argv=None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"telemetron-{args.stage}").getOrCreate()
    session.use_utc(spark)
    tables = TelemetryTables(spark, args.tables)
    if args.stage == "reset":
        tables.reset()
    elif args.stage == "ingest":
        if args.logs:
            message_log.register(spark)
            messages = spark.readStream.format(message_log.FORMAT).load(args.logs)
        else:
            messages = message_stream(spark, args.messages)
        tables.ingest(messages.select("value"), available_now=not args.until_stopped).awaitTermination()
    elif args.stage == "compact":
        readings_store.compact(tables.readings)
    elif args.stage == "roll-up":
        tables.roll_up(args.units)
    else:
        tables.fetch(args.granularity).write.text(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
