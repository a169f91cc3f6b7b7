"""Command line for scheduled runs, for use with ``spark-submit``.

Examples::

    spark-submit --py-files reelstats.zip reelstats/__main__.py daily-run \\
        --topic hdfs:///data/behavior_topic --warehouse hdfs:///dw --date 2024-03-09
    spark-submit ... reelstats/__main__.py backfill --topic ... --warehouse ...
    spark-submit ... reelstats/__main__.py rebuild --warehouse hdfs:///dw --dates 2024-03-01 2024-03-02
    spark-submit ... reelstats/__main__.py live --kind pv_uv --kafka broker:9092 \\
        --state hdfs:///live/state --serving hdfs:///live/serving --checkpoint hdfs:///live/ckpt

The session must name a shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelstats")
    commands = parser.add_subparsers(dest="command", required=True)

    run = commands.add_parser("daily-run", help="land, clean, summarise and rank one run date")
    records = run.add_mutually_exclusive_group(required=True)
    records.add_argument("--topic", help="Parquet dump of the topic records")
    records.add_argument("--kafka", help="bootstrap servers; only the date's records are read")
    run.add_argument("--topic-name", default="user-behavior")
    run.add_argument("--warehouse", required=True, help="root folder of the four layers")
    run.add_argument("--date", required=True, help="run date, yyyy-MM-dd")
    run.add_argument("--top", type=int, default=10)

    fill = commands.add_parser("backfill", help="run every message date of a topic dump")
    fill.add_argument("--topic", required=True)
    fill.add_argument("--warehouse", required=True)
    fill.add_argument("--top", type=int, default=10)

    rebuild = commands.add_parser("rebuild", help="recompute detail, summary and top of landed dates")
    rebuild.add_argument("--warehouse", required=True)
    rebuild.add_argument("--dates", nargs="+", required=True)
    rebuild.add_argument("--top", type=int, default=10)
    for command in (run, rebuild):
        command.add_argument("--publish", action="store_true",
                             help="show readers all layers at once (see reelstats.sources.publishing)")

    live = commands.add_parser("live", help="run a live window job until stopped")
    live.add_argument("--kind", choices=["pv_uv", "top_n", "uv_approx"], default="pv_uv")
    source = live.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka", help="bootstrap servers")
    source.add_argument("--folder", help="folder receiving topic records as Parquet files")
    live.add_argument("--topic-name", default="user-behavior")
    live.add_argument("--state", required=True)
    live.add_argument("--serving", required=True)
    live.add_argument("--checkpoint", required=True)
    live.add_argument("--width", type=int, default=10, help="window width in seconds")
    live.add_argument("--delay", type=int, default=5, help="watermark delay in seconds")
    live.add_argument("--trigger", default="10 seconds")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    from reelstats.session import configure
    spark = configure(SparkSession.builder.appName(f"reelstats-{args.command}").getOrCreate())

    if args.command in ("daily-run", "backfill", "rebuild"):
        from reelstats.plans.daily import backfill, leaderboard, publish_day, publish_rebuild, rebuild_dates, run_day
        from reelstats.sources.publishing import PublishedWarehouse
        from reelstats.sources.topic import day_bounds, topic_kafka_range
        from reelstats.sources.warehouse import Warehouse
        publish = getattr(args, "publish", False)
        wh = (PublishedWarehouse if publish else Warehouse)(spark, args.warehouse)
        if args.command == "daily-run":
            records = (topic_kafka_range(spark, args.kafka, *day_bounds(args.date), args.topic_name) if args.kafka
                       else spark.read.parquet(args.topic))
            (publish_day if publish else run_day)(wh, records, args.date, n=args.top).show(args.top, truncate=False)
        elif args.command == "backfill":
            dates = backfill(wh, spark.read.parquet(args.topic), n=args.top)
            print(f"processed {len(dates)} run dates: {', '.join(dates)}")
        else:
            (publish_rebuild if publish else rebuild_dates)(wh, args.dates, n=args.top)
            leaderboard(wh, args.dates).show(len(args.dates) * args.top, truncate=False)
        return

    from reelstats.sources.topic import topic_file_stream, topic_kafka_stream
    from reelstats.streaming.live import LiveWindowJob, ParquetServing
    records = (topic_kafka_stream(spark, args.kafka, args.topic_name) if args.kafka
               else topic_file_stream(spark, args.folder))
    job = LiveWindowJob(state_dir=args.state, serving=ParquetServing(args.serving), kind=args.kind,
                        width_seconds=args.width, delay_seconds=args.delay)
    job.start(records, args.checkpoint, processing_time=args.trigger).awaitTermination()


if __name__ == "__main__":
    main()
