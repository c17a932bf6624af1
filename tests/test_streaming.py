"""Streaming landing: the final table equals the batch result, across a restart."""

from __future__ import annotations

import json
import os

from attainlens.sources.events import replace_event_day
from attainlens.streaming import landing as S

# Made-up export rows for the test, one hourly file each.
HOURS = [f"2024-01-10_{h:02d}.json" for h in range(12)]


def _write_hour(folder, site, i):
    rows = [{"event_id": i * 10 + k, "user_id": str(100 + k), "session_id": 1, "event_type": "Page Load",
             "client_event_time": "2024-01-10 03:00:00",
             "event_properties": {"CURRENT_URL": f"https://x.example/class/{k}/activity/{i}"}}
            for k in range(3)]
    with open(os.path.join(folder, site), "w") as f:
        f.write("\n".join(json.dumps(r) for r in rows) + "\n")


def test_landing_survives_restart(spark, scratch):
    incoming, table, progress = (os.path.join(scratch, p) for p in ("in", "table", "progress"))
    os.makedirs(incoming)
    for i, site in enumerate(HOURS[:6]):
        _write_hour(incoming, site, i)
    S.run_to_completion(S.start_event_landing(spark, incoming, table, progress, max_files_per_trigger=2))
    first = S.read_event_table(spark, table).count()
    assert first == 18
    for i, site in enumerate(HOURS[6:], start=6):
        _write_hour(incoming, site, i)
    # A restart with the same progress folder picks up only the new files.
    S.run_to_completion(S.start_event_landing(spark, incoming, table, progress, max_files_per_trigger=2))
    S.run_to_completion(S.start_event_landing(spark, incoming, table, progress))
    rows = S.read_event_table(spark, table).collect()
    assert len(rows) == 36
    assert len({(r["event_id"], r["site"]) for r in rows}) == 36
    assert {str(r["export_day"]) for r in rows} == {"2024-01-10"}


def test_page_signals_stream(spark, scratch):
    incoming, sink, progress = (os.path.join(scratch, p) for p in ("in", "sink", "progress"))
    os.makedirs(incoming)
    for i, site in enumerate(HOURS[:4]):
        _write_hour(incoming, site, i)
    S.run_to_completion(S.start_page_signals(spark, incoming, sink, progress, max_files_per_trigger=1))
    rows = S.read_signal_table(spark, sink).collect()
    assert len(rows) == 12
    assert {r["activity_id"] for r in rows} == {0, 1, 2, 3}


def test_files_far_older_than_others_still_land(spark, scratch):
    """A delivery that kept its old time stamp lands, also after a restart."""
    for name, start, read in (("table", S.start_event_landing, S.read_event_table),
                              ("signals", S.start_page_signals, S.read_signal_table)):
        incoming, table, progress = (os.path.join(scratch, name, p) for p in ("in", "table", "progress"))
        os.makedirs(incoming)
        _write_hour(incoming, HOURS[0], 0)
        S.run_to_completion(start(spark, incoming, table, progress))
        for i in (1, 2):
            _write_hour(incoming, HOURS[i], i)
            stamp = os.path.getmtime(os.path.join(incoming, HOURS[0])) - i * 10 * 86400
            os.utime(os.path.join(incoming, HOURS[i]), (stamp, stamp))
            S.run_to_completion(start(spark, incoming, table, progress))
        assert read(spark, table).count() == 9, name


def test_a_landed_day_can_be_rewritten(spark, scratch):
    incoming, table, progress = (os.path.join(scratch, p) for p in ("in", "table", "progress"))
    os.makedirs(incoming)
    days = ["2024-01-10_03.json", "2024-01-12_03.json", "2024-01-14_03.json"]
    for i, site in enumerate(days[:2]):
        _write_hour(incoming, site, i)
    S.run_to_completion(S.start_event_landing(spark, incoming, table, progress))
    one = S.read_event_table(spark, table).where("event_id = 0").drop("export_day").checkpoint()
    replace_event_day(one, table, "2024-01-10")
    assert sorted(r.event_id for r in S.read_event_table(spark, table).collect()) == [0, 10, 11, 12]
    _write_hour(incoming, days[2], 2)
    S.run_to_completion(S.start_event_landing(spark, incoming, table, progress))
    assert sorted(r.event_id for r in S.read_event_table(spark, table).collect()) == [0, 10, 11, 12, 20, 21, 22]
