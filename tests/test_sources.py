"""Readers and writers: exact round trips against the rows they came from."""

from __future__ import annotations

import gzip
import io
import json
import os
import zipfile

from pyspark.sql import functions as F

from attainlens.schemas import PAGE_EVENT_COLUMNS, PAGE_EVENT_SCHEMA
from attainlens.sources import events as E
from attainlens.sources.extracts import read_fact_extract, write_extract
from attainlens.sources.items import decode_items, encode_items
from attainlens.sources.tables import read_table

# Made-up export lines for the test.
LINES = [
    {"event_id": 1, "user_id": "18001", "session_id": 5, "event_type": "Page Load",
     "client_event_time": "2024-01-10 03:00:00.123000",
     "event_properties": {"CURRENT_URL": "https://x.example/class/7"}},
    {"event_properties": {"CURRENT_URL": "https://x.example/home", "TEXT": "café"},
     "event_type": "Click", "event_id": 2, "session_id": 5, "unknown_field": 1,
     "client_event_time": "2024-01-10 03:10:00"},
]


def _write(path, lines, gz=False):
    data = "\n".join(json.dumps(x) for x in lines).encode() + b"\n"
    with (gzip.open(path, "wb") if gz else open(path, "wb")) as f:
        f.write(data)


def test_read_events_plain_and_gzip(spark, scratch):
    _write(os.path.join(scratch, "2024-01-10_03.json"), LINES)
    _write(os.path.join(scratch, "2024-01-10_04.json.gz"), LINES[:1], gz=True)
    df = E.read_events(spark, scratch)
    assert df.columns == PAGE_EVENT_COLUMNS
    rows = sorted(df.collect(), key=lambda r: (r["site"], r["event_id"]))
    assert [(r["site"], r["event_id"]) for r in rows] == [
        ("2024-01-10_03.json", 1), ("2024-01-10_03.json", 2), ("2024-01-10_04.json", 1)]
    assert rows[1]["user_id"] is None and rows[1]["event_properties"]["TEXT"] == "café"
    assert rows[0]["client_event_time"].microsecond == 123000


def test_read_event_archives(spark, scratch):
    target = os.path.join(scratch, "2024-01-10.zip")
    with zipfile.ZipFile(target, "w") as z:
        for site, lines in [("2024-01-10_03.json", LINES), ("2024-01-10_04.json", LINES[:1])]:
            buf = io.BytesIO()
            with gzip.GzipFile(fileobj=buf, mode="wb") as g:
                g.write(("\n".join(json.dumps(x) for x in lines) + "\n").encode())
            z.writestr(site + ".gz", buf.getvalue())
    df = E.read_event_archives(spark, scratch)
    got = sorted((r["site"], r["event_id"]) for r in df.collect())
    assert got == [("2024-01-10_03.json", 1), ("2024-01-10_03.json", 2), ("2024-01-10_04.json", 1)]


def test_event_store_replaces_only_one_day(spark, sf001, scratch):
    pe = read_table(spark, sf001, "page_events")
    store = os.path.join(scratch, "store")
    E.write_event_store(pe, store)
    day = E.read_event_store(spark, store).groupBy("export_day").count().orderBy("export_day").first()[0]
    before = E.read_event_store(spark, store).where(F.col("export_day") != F.lit(day)).count()
    E.replace_event_day(pe.limit(0), store, str(day))
    after = E.read_event_store(spark, store)
    assert after.where(F.col("export_day") == F.lit(day)).count() == 0
    assert after.count() == before


def test_extract_round_trip(spark, sf001, scratch):
    from attainlens.operators import assessments as A
    from attainlens.sources.tables import CourseTables
    facts = A.assessment_facts(CourseTables(spark, sf001), as_of="2024-04-29 00:00")
    path = write_extract(facts, scratch, "ongoing_facts", 20240429, [F.col("class_id")])
    back = read_fact_extract(spark, path, index_column=False)
    assert sorted(back.collect()) == sorted(facts.collect())


def test_tagged_items_round_trip(spark, sf001):
    p = read_table(spark, sf001, "level_predictions")
    items = p.select(encode_items(p).alias("item"))
    back = decode_items(items, p.schema)
    assert sorted(back.collect()) == sorted(p.collect())
    one = json.loads(items.first()["item"])
    assert set(one) == set(p.columns) and "L" in one["predicted_prob"] and "M" in one["interactions"]


def test_page_event_schema_matches_table(spark, sf001):
    assert read_table(spark, sf001, "page_events").schema == PAGE_EVENT_SCHEMA


def test_dated_extract_is_ordered_and_replaced(spark, sf001, scratch):
    import glob
    import csv
    from attainlens.plans import assessment_jobs
    facts = assessment_jobs.ongoing_facts_extract(spark, sf001, extract_dir=scratch)
    assessment_jobs.ongoing_facts_extract(spark, sf001, extract_dir=scratch)
    path = os.path.join(scratch, "ongoing_facts_20240429")
    back = read_fact_extract(spark, path, index_column=False)
    assert sorted(back.collect()) == sorted(facts.collect())
    keys = []
    for part in sorted(glob.glob(os.path.join(path, "part-*.csv"))):
        with open(part) as f:
            for rec in csv.DictReader(f):
                keys.append((int(rec["class_id"]), int(rec["activity_id"]), rec["slug"],
                             rec["submitted_at"] or ""))
    assert keys == sorted(keys) and len(keys) == facts.count()


def test_site_is_the_decoded_base_name(spark, scratch):
    # Made-up file names with a blank and a plus sign.
    _write(os.path.join(scratch, "2024-01-10 03+a.json"), LINES[:1])
    _write(os.path.join(scratch, "2024-01-10_05%.json.gz"), LINES[:1], gz=True)
    got = sorted(r["site"] for r in E.read_events(spark, scratch).collect())
    assert got == ["2024-01-10 03+a.json", "2024-01-10_05%.json"]
