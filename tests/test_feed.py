"""Tests for streaming from an archive folder. The empty and partially written files are synthetic."""

import os

from leadgrid.settings import BUSINESS_TYPES
from leadgrid.sources.archive_folder import ArchiveFolder
from leadgrid.streaming.archive import CellCompletion, FileIngest
from leadgrid.streaming.feed import ArchiveFeed
from tests.builders import document, make_landed_file, collect_sorted


def write_archive_file(root, file_key, body):
    path = root / "archive" / file_key
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(body)
    return path


def make_feed(spark, root):
    return ArchiveFeed(ArchiveFolder(spark, f"{root}/archive"), f"{root}/listing")


def test_ingests_files_exactly_once_across_restarts_and_quarantines_zero_byte_file(
    spark, tmp_path
):
    def run_ingest():
        feed = make_feed(spark, tmp_path)
        feed.poll()
        job = FileIngest(feed.rows(), f"{tmp_path}/job")
        job.catch_up()
        return job

    body = make_landed_file("0_0", "hostel", [document("a")])["body"]
    write_archive_file(tmp_path, "raw/0_0/hostel.json", body)
    write_archive_file(tmp_path, "raw/0_0/restaurant.json", "")
    write_archive_file(tmp_path, "raw/0_2/hostel.json.unfinished.tmp", body)
    assert collect_sorted(run_ingest().result(), "place_id", "documents") == [("a", 1)]

    os.utime(
        write_archive_file(tmp_path, "raw/0_1/hostel.json", body), (86_400, 86_400)
    )
    job = run_ingest()
    assert collect_sorted(job.result(), "place_id", "file_key", "documents") == [
        ("a", "raw/0_0/hostel.json", 2)
    ]
    assert collect_sorted(job.quarantine.read(), "file_key", "reason") == [
        ("raw/0_0/restaurant.json", "unreadable_file")
    ]


def test_running_stream_completes_cell_when_last_file_is_zero_bytes(spark, tmp_path):
    *first_types, last_type = BUSINESS_TYPES
    for business_type in first_types:
        write_archive_file(tmp_path, f"raw/0_0/{business_type}.json", "[]")
    feed = make_feed(spark, tmp_path)
    job = CellCompletion(
        feed.rows(), f"{tmp_path}/job", spark.sql("SELECT '0_0' AS cell_id")
    )

    def land_last_file_and_stop():
        write_archive_file(tmp_path, f"raw/0_0/{last_type}.json", "")
        feed.poll()
        (query,) = spark.streams.active
        query.processAllAvailable()
        query.stop()

    job.follow("1 second", land_last_file_and_stop)
    assert collect_sorted(job.result(), "cell_id", "empty_files") == [("0_0", 3)]
