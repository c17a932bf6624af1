"""Command line for the scheduled jobs.

    python -m attainlens.cli daily   --tables T --store S --day 20240429 [--bootstrap]
    python -m attainlens.cli repair  --tables T --store S --day 20240422
    python -m attainlens.cli backfill --tables T --store S
    python -m attainlens.cli retrain --tables T --models M --as-of "2024-05-31 00:00"
    python -m attainlens.cli lookup  --store S --day 20240429 [--class-id 170005] --out O
    python -m attainlens.cli land    --incoming I --table E --progress P
    python -m attainlens.cli land-archives --incoming Z --table E
    python -m attainlens.cli release --tables T --store S --models M --day 20240422
    python -m attainlens.cli erase   --events-store E --store S --students IDS

``daily``, ``repair``, ``backfill``, ``retrain`` and ``release`` take ``--database <JDBC URL>``
to read the course tables from the database itself.

The session comes from ``SparkSession.builder.getOrCreate()``, so the usual
``spark-submit`` configuration (master, ``spark.checkpoint.dir``, memory)
applies; ``--local`` starts a local session instead.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession


def _session(local: bool) -> SparkSession:
    if local:
        from attainlens.session import local_session
        return local_session()
    return SparkSession.builder.appName("attainlens").getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="attainlens")
    parser.add_argument("--local", action="store_true", help="run on a local session")
    sub = parser.add_subparsers(dest="command", required=True)

    daily = sub.add_parser("daily", help="run one day: increment, merge, store, score, publish")
    daily.add_argument("--tables", required=True)
    daily.add_argument("--store", required=True)
    daily.add_argument("--day", type=int, required=True)
    daily.add_argument("--models")
    daily.add_argument("--bootstrap", action="store_true")
    daily.add_argument("--mode", choices=["replace", "accumulate"], default="replace")
    daily.add_argument("--scaling", choices=["global", "per_class"], default="global")
    daily.add_argument("--events-store", help="day-partitioned event table to read the day from")

    repair = sub.add_parser("repair", help="rebuild the missed snapshot before a run day")
    repair.add_argument("--tables", required=True)
    repair.add_argument("--store", required=True)
    repair.add_argument("--day", type=int, required=True)

    retrain = sub.add_parser("retrain", help="append the semester to the history, fit and save the classifier")
    retrain.add_argument("--tables", required=True)
    retrain.add_argument("--models", required=True)
    retrain.add_argument("--history", help="folder of the stored histories (default: one for these tables)")
    retrain.add_argument("--as-of", required=True)

    backfill = sub.add_parser("backfill", help="rebuild the snapshots of every run day of the events")
    backfill.add_argument("--tables", required=True)
    backfill.add_argument("--store", required=True)
    backfill.add_argument("--events-store", help="day-partitioned event table to read instead of the export")

    release = sub.add_parser("release", help="retrain as of a day, and score the stored snapshots with the models in force")
    release.add_argument("--tables", required=True)
    release.add_argument("--store", required=True)
    release.add_argument("--models", required=True)
    release.add_argument("--day", type=int, required=True)

    erase = sub.add_parser("erase", help="erase students from the event store and the daily store")
    erase.add_argument("--events-store", required=True)
    erase.add_argument("--store", required=True)
    erase.add_argument("--students", required=True, help="text file with one user id per line")

    for job in (daily, repair, retrain, backfill, release):
        job.add_argument("--database", help="JDBC URL of the course database, read instead of the tables' course files")

    lookup = sub.add_parser("lookup", help="one day's predictions, for a class or all")
    lookup.add_argument("--store", required=True)
    lookup.add_argument("--day", type=int, required=True)
    lookup.add_argument("--class-id")
    lookup.add_argument("--out", required=True, help="folder for the result as JSON lines")

    land = sub.add_parser("land", help="land arriving hourly files into the event table")
    land.add_argument("--incoming", required=True)
    land.add_argument("--table", required=True)
    land.add_argument("--progress", required=True)
    land.add_argument("--continuous", action="store_true", help="keep running (default: drain and stop)")

    archives = sub.add_parser("land-archives", help="land delivered zip archives, each replacing its day")
    archives.add_argument("--incoming", required=True)
    archives.add_argument("--table", required=True)

    args = parser.parse_args(argv)
    spark = _session(args.local)
    course = None
    if getattr(args, "database", None):
        from attainlens.sources.tables import CourseTables
        course = CourseTables.from_database(spark, args.database)

    if args.command == "daily":
        from attainlens.plans.daily import run_daily
        out = run_daily(spark, args.tables, args.store, args.day, bootstrap=args.bootstrap,
                        mode=args.mode, model_dir=args.models, scaling=args.scaling,
                        event_store=args.events_store, course=course)
        print(json.dumps({"day": args.day, "predictions": out.count()}))
    elif args.command == "repair":
        from attainlens.plans.daily import repair_gap
        print(json.dumps({"repaired": repair_gap(spark, args.tables, args.store, args.day, course=course)}))
    elif args.command == "backfill":
        from attainlens.plans.backfill import backfill_snapshots
        from attainlens.sources.events import read_event_store
        from attainlens.sources.tables import CourseTables, page_events
        events = read_event_store(spark, args.events_store) if args.events_store else page_events(spark, args.tables)
        stored = backfill_snapshots(spark, events, course or CourseTables(spark, args.tables),
                                    f"{args.store.rstrip('/')}/daily_snapshots")
        print(json.dumps({"rows": stored.count()}))
    elif args.command == "retrain":
        from attainlens.plans.training_jobs import semester_retrain_job
        report = semester_retrain_job(spark, args.tables, as_of=args.as_of, model_dir=args.models,
                                      history_dir=args.history, course=course)
        print(json.dumps(report.first().asDict()))
    elif args.command == "release":
        from attainlens.plans.releases import release_model, rescore_snapshots
        path = release_model(spark, args.tables, args.models, args.day, course)
        print(json.dumps({"model": path, "rows": rescore_snapshots(spark, args.store, args.models).count()}))
    elif args.command == "erase":
        from attainlens.plans.erasure import erase_students
        students = spark.read.text(args.students).withColumnRenamed("value", "user_id")
        for day in erase_students(spark, students, args.events_store, args.store).where("rows_erased > 0").collect():
            print(json.dumps(day.asDict()))
    elif args.command == "lookup":
        from attainlens.plans.daily import lookup_predictions
        lookup_predictions(spark, args.store, args.day, args.class_id).write.mode("overwrite").json(args.out)
    elif args.command == "land":
        from attainlens.streaming.landing import run_to_completion, start_event_landing
        query = start_event_landing(spark, args.incoming, args.table, args.progress,
                                    available_now=not args.continuous,
                                    processing_time="1 minute" if args.continuous else None)
        run_to_completion(query)
    elif args.command == "land-archives":
        from attainlens.sources.events import land_event_archives
        print(json.dumps({"days": land_event_archives(spark, args.incoming, args.table)}))
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
