"""Delivered archives: read by member, and landed beside a stream in the day-partitioned store."""

from __future__ import annotations

import glob
import gzip
import json
import os
import zipfile

import pytest

from attainlens import cli
from attainlens.sources import events as E
from attainlens.streaming import landing as S


def _lines(ids) -> bytes:
    # Made-up export lines for the test.
    rows = [{"event_id": i, "user_id": "18001", "session_id": 1, "event_type": "Page Load",
             "client_event_time": "2024-01-10 03:00:00"} for i in ids]
    return "".join(json.dumps(r) + "\n" for r in rows).encode()


def _archive(folder, name, hours) -> None:
    os.makedirs(folder, exist_ok=True)
    with zipfile.ZipFile(os.path.join(folder, name), "w") as z:
        z.writestr("export/", b"")
        for site, ids in hours.items():
            z.writestr(f"export/{site}.gz", gzip.compress(_lines(ids)))


def _landed(spark, store) -> list[int]:
    return sorted(r.event_id for r in S.read_event_table(spark, store).collect())


def test_members_are_shared_out_by_size(spark, scratch, monkeypatch):
    monkeypatch.setattr(E, "UNPACK_TASK_BYTES", 1)  # so every member is a span of its own
    _archive(scratch, "2024-01-10.zip", {f"2024-01-10_0{h}.json": [10 * h, 10 * h + 1] for h in range(6)})
    _archive(scratch, "2024-01-11.zip", {"2024-01-11_03.json": [70], "2024-01-11_04.json": []})
    df = E.read_event_archives(spark, scratch)
    assert df.rdd.getNumPartitions() >= 8
    assert sorted((r.site, r.event_id) for r in df.collect()) == sorted(
        [(f"2024-01-10_0{h}.json", 10 * h + k) for h in range(6) for k in (0, 1)] + [("2024-01-11_03.json", 70)])


def test_a_folder_without_archives_reads_as_empty(spark, scratch):
    _archive(scratch, "2024-01-10.zip", {})
    assert E.read_event_archives(spark, scratch).count() == 0


def test_archives_replace_days_that_a_stream_landed(spark, scratch):
    incoming, store, progress, zips = (os.path.join(scratch, p) for p in ("in", "store", "progress", "zips"))
    os.makedirs(incoming)

    def arrive(site, ids):
        with open(os.path.join(incoming, site), "wb") as f:
            f.write(_lines(ids))

    def stream():
        S.run_to_completion(S.start_event_landing(spark, incoming, store, progress))

    arrive("2024-01-10_03.json", [1, 2])
    arrive("2024-01-12_03.json", [3])
    stream()
    _archive(zips, "2024-01-10.zip", {"2024-01-10_03.json": [1, 2, 2], "2024-01-10_04.json": [4]})
    assert E.land_event_archives(spark, zips, store) == ["2024-01-10"]
    assert _landed(spark, store) == [1, 2, 2, 3, 4]

    # The stream stopped before it noted its batch as done, and tries it again: the replaced day stays as it is.
    for note in glob.glob(os.path.join(progress, "commits", "*")) + glob.glob(os.path.join(progress, "commits", ".*.crc")):
        os.remove(note)
    stream()
    assert _landed(spark, store) == [1, 2, 2, 3, 4]

    # New files of the replaced day still land, and landing the archive once more puts the day back.
    arrive("2024-01-10_05.json", [5])
    stream()
    assert _landed(spark, store) == [1, 2, 2, 3, 4, 5]
    assert cli.main(["land-archives", "--incoming", zips, "--table", store]) == 0
    assert _landed(spark, store) == [1, 2, 2, 3, 4]


def test_the_newest_archive_of_a_day_counts(spark, scratch):
    zips, store = scratch + "/zips", scratch + "/store"
    _archive(zips, "2024-01-10-late.zip", {"2024-01-10_03.json": [1, 2]})
    _archive(zips, "2024-01-10.zip", {"2024-01-10_03.json": [1]})
    os.utime(zips + "/2024-01-10.zip", (1, 1))
    E.land_event_archives(spark, zips, store)
    assert _landed(spark, store) == [1, 2]


def test_a_small_day_is_unpacked_by_one_task(spark, scratch):
    zips, store = scratch + "/zips", scratch + "/store"
    hours = {f"2024-01-10_{h:02d}.json": [h, h] for h in range(6)}  # every event comes twice
    _archive(zips, "2024-01-10.zip", {**hours, "2024-01-10_06.json": [], "2024-01-10_07.json": [None]})
    _archive(zips, "2024-01-11.zip", {"2024-01-11_03.json": []})
    assert E.land_event_archives(spark, zips, store) == ["2024-01-10", "2024-01-11"]
    rows = S.read_event_table(spark, store).collect()
    assert sorted((r.site, r.event_id) for r in rows if r.event_id is not None) == sorted(
        (site, i) for site, ids in hours.items() for i in ids)
    assert [r.site for r in rows if r.event_id is None] == ["2024-01-10_07.json"]
    assert len(glob.glob(store + "/export_day=2024-01-10/delivery=*/part-*")) == 1


def test_an_archive_without_a_date_is_refused(spark, scratch):
    _archive(scratch + "/zips", "export.zip", {"2024-01-10_03.json": [1]})
    with pytest.raises(ValueError, match="no date"):
        E.land_event_archives(spark, scratch + "/zips", scratch + "/store")
    assert not os.path.exists(scratch + "/store")
