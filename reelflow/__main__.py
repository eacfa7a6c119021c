"""Work on the media tables at a lasting location from the command line."""

import argparse

from pyspark.sql import SparkSession

from reelflow.plans import lasting

parser = argparse.ArgumentParser(prog="reelflow", description=__doc__)
commands = parser.add_subparsers(dest="command", required=True)
for name, text in {
    "create": "create the tables, or empty them",
    "load": "load the landed tables (Parquet, CSV or JSON)",
    "audit": "report the quality checks and keep the report",
    "samples": "list keys that fail the referential checks",
    "describe": "list tables and columns",
}.items():
    command = commands.add_parser(name, help=text)
    command.add_argument("root", help="folder of the tables, shared by all executors")
    if name == "load":
        command.add_argument("source", help="folder of the landed tables")
options = vars(parser.parse_args())
command, spark = options.pop("command"), SparkSession.builder.getOrCreate()
report = getattr(lasting, command)(spark, *options.values())
if report is not None:
    report.show(1_000, truncate=False)
if command == "audit":
    lasting.samples(spark, **options).show(1_000, truncate=False)
