"""Tests for fetching and downloading with stubbed HTTP responses; no server is started."""

import hashlib
import io
import urllib.error
import urllib.request
from collections import Counter
from pathlib import Path

import pytest

from skyledger.jobs.archive_summary import summarise_archives
from skyledger.jobs.download import download_archive, fetch_and_persist
from skyledger.jobs.load import scan_archive
from skyledger.jobs.reconcile import reconcile_archive
from skyledger.sources.archive import read_files
from skyledger.sources.fetching import HttpFetcher, RecordedFetcher, http_get
from skyledger.streaming.downloads import read_progress, start_download_metrics
from skyledger.streaming.inputs import read_download_log_stream
from tests import odd_tables
from tests.builders import (
    make_dataframe,
    make_listing_page,
    collect_sorted_tuples,
    make_station_file,
    collect_tuples,
    write_tree,
)

BASE_URL = "https://weather.example/daily/"
TIMEOUT_RESPONSE = (None, "")
COLD_STATION_FILE = make_station_file("001", {"1930-01-01": 10})
WARM_STATION_FILE = make_station_file("002", {"1930-01-01": 70})


class FakeNetwork:
    """HTTP stub that returns each URL's responses in order and logs requests to a file."""

    def __init__(self, log: Path, responses: dict[str, list]) -> None:
        self._log = log
        log.touch(exist_ok=False)

        def get(url: str, timeout: float) -> tuple[int, bytes]:
            prior_attempts = log.read_text().split("\n").count(url)
            with log.open("a") as log_file:
                log_file.write(f"{url}\n")
            status, body = [*responses.get(url, [])[prior_attempts:], TIMEOUT_RESPONSE][
                0
            ]
            if status is None:
                raise TimeoutError(f"nothing within {timeout} seconds")
            return status, body if isinstance(body, bytes) else body.encode()

        self.fetch = HttpFetcher(concurrency=2, timeout=5, pause=0, get=get)

    def requests(self) -> Counter:
        return Counter(
            url.removeprefix(BASE_URL) for url in self._log.read_text().splitlines()
        )


def make_fake_network(log: Path, files: dict[str, list]) -> FakeNetwork:
    responses = {f"{BASE_URL}1930/{name}": attempts for name, attempts in files.items()}
    return FakeNetwork(
        log, responses | {f"{BASE_URL}1930/": [(200, make_listing_page(*files))]}
    )


def read_downloaded_files(archive: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in archive.glob("1930/*/*")}


@pytest.fixture
def roots(spark):
    return make_dataframe(
        spark, "archive_roots", [{"base_url": BASE_URL}, {"base_url": BASE_URL}]
    )


@pytest.fixture
def archive(tmp_path) -> Path:
    return tmp_path / "an archive, 100% é"


def test_live_and_recorded_fetchers_return_same_results(spark, tmp_path):
    responses = odd_tables.make_tables()["file_responses"]
    recorded = {
        (r["url"], r["attempt"]): (r["http_status"], r["body"]) for r in responses
    }
    responses_by_url = {
        url: [recorded.get((url, n), TIMEOUT_RESPONSE) for n in range(1, 5)]
        for url, _ in recorded
    }
    requests_df = spark.createDataFrame(
        [(url,) for url in [*responses_by_url, "nowhere"]], "url string"
    )

    live_df = FakeNetwork(tmp_path / "log", responses_by_url).fetch(requests_df)
    replayed_df = RecordedFetcher(make_dataframe(spark, "file_responses", responses))(
        requests_df
    )
    columns = [
        "url",
        "ok",
        "tries",
        "status",
        "body",
        "length(error) > 0",
        "log.http_status",
    ]
    assert collect_sorted_tuples(live_df.selectExpr(columns)) == collect_sorted_tuples(
        replayed_df.selectExpr(columns)
    )


def test_persisted_responses_are_not_refetched(spark, tmp_path):
    network = make_fake_network(tmp_path / "log", {"a.csv": [(200, COLD_STATION_FILE)]})
    requests_df = spark.createDataFrame([(f"{BASE_URL}1930/a.csv",)], "url string")
    responses_df = fetch_and_persist(
        requests_df, network.fetch, str(tmp_path / "answers")
    )
    assert (
        responses_df.count() == 1
        and responses_df.first().body == COLD_STATION_FILE.encode()
    )
    assert network.requests() == {"1930/a.csv": 1}


def test_concurrency_sets_partition_count(spark):
    requests_df = spark.range(100, numPartitions=7).selectExpr("string(id) AS url")
    assert HttpFetcher(concurrency=3)(requests_df).rdd.getNumPartitions() == 3


def test_http_get_encodes_file_name_and_propagates_timeout_and_status(monkeypatch):
    def raise_not_found(url, timeout):
        assert (url, timeout) == (f"{BASE_URL}1930/a%20%26%23%3F.csv", 7)
        raise urllib.error.HTTPError(
            url, 404, "Not Found", {}, io.BytesIO(b"error page")
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_not_found)
    assert http_get(f"{BASE_URL}1930/a &#?.csv", 7) == (404, b"error page")


def test_download_stores_successes_unchanged_and_records_failures(
    roots, archive, tmp_path
):
    binary_body = b"\xff\x00 not text\r"
    files = {
        "a.csv": [(503, "busy"), (200, COLD_STATION_FILE)],
        "b.gz": [(200, binary_body)],
    }
    failing_files = {"c.csv": [(404, "no")] * 9}
    network = make_fake_network(tmp_path / "log", files | failing_files)
    download = download_archive(roots, str(archive), 1930, 1931, fetch=network.fetch)

    assert read_downloaded_files(archive) == {
        "a.csv": COLD_STATION_FILE.encode(),
        "b.gz": binary_body,
    }
    assert collect_sorted_tuples(
        download.files, "file_name", "outcome", "tries", "status", "sha256"
    ) == [
        (
            "a.csv",
            "added",
            2,
            200,
            hashlib.sha256(COLD_STATION_FILE.encode()).hexdigest(),
        ),
        ("b.gz", "added", 1, 200, hashlib.sha256(binary_body).hexdigest()),
        ("c.csv", "failed", 3, 404, None),
    ]
    assert collect_sorted_tuples(download.listings, "year", "ok") == [
        (1930, True),
        (1931, False),
    ]
    summary = collect_tuples(
        download.summary(), "year", "listed", "fetched", "unanswered"
    )
    assert summary == [(1930, 3, 2, 0), (1931, 0, 0, 1), (None, 3, 2, 1)]
    assert network.requests()["1930/"] == 1 and network.requests()["1930/c.csv"] == 3


def test_same_file_name_from_two_archives_is_stored_separately(
    spark, archive, tmp_path
):
    bodies = {BASE_URL: COLD_STATION_FILE, "https://mirror.example/": WARM_STATION_FILE}
    responses = {f"{root}1930/": [(200, make_listing_page("a.csv"))] for root in bodies}
    responses |= {f"{root}1930/a.csv": [(200, body)] for root, body in bodies.items()}
    roots = make_dataframe(
        spark, "archive_roots", [{"base_url": root} for root in bodies]
    )
    network = FakeNetwork(tmp_path / "log", responses)
    download_archive(roots, str(archive), 1930, 1930, fetch=network.fetch)
    stored_df = read_files(spark, str(archive))
    expected = [
        (f"{root}1930/a.csv", 1930, "a.csv", body) for root, body in bodies.items()
    ]
    assert collect_sorted_tuples(stored_df) == sorted(expected)


def test_rerun_overwrites_changed_files_and_preserves_other_files(
    roots, archive, tmp_path
):
    initial_files = dict.fromkeys(
        ["same", "revised", "failing", "withdrawn"], [(200, COLD_STATION_FILE)]
    )
    download_archive(
        roots,
        str(archive),
        1930,
        1930,
        fetch=make_fake_network(tmp_path / "1", initial_files).fetch,
    )
    rerun_files = {
        "same": [(200, COLD_STATION_FILE)],
        "revised": [(200, WARM_STATION_FILE)],
        "failing": [(500, "oops")],
    }
    network = make_fake_network(
        tmp_path / "2", rerun_files | {"new": [(200, WARM_STATION_FILE)]}
    )
    download = download_archive(roots, str(archive), 1930, 1930, fetch=network.fetch)

    outcomes = [
        outcome
        for _, outcome in collect_sorted_tuples(download.files, "url", "outcome")
    ]
    assert outcomes == ["failed", "added", "replaced", "unchanged", "unlisted"]
    bodies = dict.fromkeys(initial_files, COLD_STATION_FILE) | {
        "revised": WARM_STATION_FILE,
        "new": WARM_STATION_FILE,
    }
    expected = {name: body.encode() for name, body in bodies.items()}
    assert read_downloaded_files(archive) == expected


def test_resume_requests_only_missing_or_incomplete_files(roots, archive, tmp_path):
    initial_bodies = {
        "whole": COLD_STATION_FILE,
        "cut": COLD_STATION_FILE[:-1],
        "empty": "",
        "page": "<html>\n",
    }
    initial_network = make_fake_network(
        tmp_path / "1", {name: [(200, body)] for name, body in initial_bodies.items()}
    )
    download_archive(roots, str(archive), 1930, 1930, fetch=initial_network.fetch)

    remote_files = dict.fromkeys(
        [*initial_bodies, "missing"], [(200, WARM_STATION_FILE)]
    )
    expected = dict.fromkeys(remote_files, WARM_STATION_FILE.encode()) | {
        "whole": COLD_STATION_FILE.encode()
    }
    for log, expected_requests in [
        ("2", ["", "cut", "empty", "page", "missing"]),
        ("3", [""]),
    ]:
        network = make_fake_network(tmp_path / log, remote_files)
        download_archive(
            roots, str(archive), 1930, 1930, resume=True, fetch=network.fetch
        )
        assert network.requests() == {f"1930/{name}": 1 for name in expected_requests}
        assert read_downloaded_files(archive) == expected


def test_summary_from_base_urls_reports_failed_and_rejected_files(
    roots, archive, tmp_path
):
    files = {
        "a": [(200, COLD_STATION_FILE)],
        "b": [(200, WARM_STATION_FILE)],
        "notes": [(200, "hello")],
        "dead": [],
    }
    fetch = make_fake_network(tmp_path / "log", files).fetch
    summary = summarise_archives(
        roots, str(archive), "temp_mean", 1930, 1930, fetch=fetch
    )
    assert collect_tuples(summary.statistics, "year", "month", "n", "mean") == [
        (1930, 1, 2, 40)
    ]
    assert collect_tuples(summary.failed_fetches, "file_name") == [("dead",)]
    assert collect_tuples(summary.rejected, "file_name", "problem") == [
        ("notes", "bad_header")
    ]


@pytest.mark.parametrize("plain", [False, True])
def test_long_urls_and_names_are_stored_resumed_and_scanned(
    spark, archive, tmp_path, plain
):
    root = f"{BASE_URL}{'deep/' * 60}"
    name = "n" * 300
    responses = {
        f"{root}1930/": [(200, make_listing_page(name))] * 2,
        f"{root}1930/{name}": [(200, COLD_STATION_FILE)],
    }
    roots = make_dataframe(spark, "archive_roots", [{"base_url": root}])
    options = {
        "resume": True,
        "plain": plain,
        "fetch": FakeNetwork(tmp_path / "log", responses).fetch,
    }
    for outcome in ("added", "skipped"):
        download = download_archive(roots, str(archive), 1930, 1930, **options)
        assert collect_tuples(download.files, "url", "outcome") == [
            (f"{root}1930/{name}", outcome)
        ]
    assert collect_tuples(
        scan_archive(spark, str(archive)), "file_name", "temp_mean"
    ) == [(name, "10")]


def test_plain_file_matching_one_url_is_treated_as_its_local_copy(
    spark, roots, archive, tmp_path
):
    write_tree(archive, {"1930/a.csv": COLD_STATION_FILE})
    for resume, request_count, temperature in [(True, 0, "10"), (False, 1, "70")]:
        network = make_fake_network(
            tmp_path / temperature, {"a.csv": [(200, WARM_STATION_FILE)]}
        )
        download_archive(
            roots, str(archive), 1930, 1930, resume=resume, fetch=network.fetch
        )
        assert network.requests()["1930/a.csv"] == request_count
        assert collect_tuples(scan_archive(spark, str(archive)), "temp_mean") == [
            (temperature,)
        ]
    assert (archive / "1930/a.csv").read_text() == WARM_STATION_FILE


def test_plain_file_matching_two_archives_is_not_overwritten(spark, archive, tmp_path):
    write_tree(archive, {"1930/a.csv": COLD_STATION_FILE})
    base_urls = [BASE_URL, "https://mirror.example/"]
    roots = make_dataframe(
        spark, "archive_roots", [{"base_url": base_url} for base_url in base_urls]
    )
    pages = {
        f"{base_url}1930/": [(200, make_listing_page("a.csv"))] * 2
        for base_url in base_urls
    }
    network = FakeNetwork(tmp_path / "log", pages)
    with pytest.raises(ValueError, match="claim the same plain files"):
        download_archive(roots, str(archive), 1930, 1930, fetch=network.fetch)
    files_df = download_archive(
        roots, str(archive), 1930, 1930, plain=True, fetch=network.fetch
    ).files
    assert set(collect_tuples(files_df, "url", "outcome")) == {
        (f"{page_url}a.csv", "conflict") for page_url in pages
    }
    assert (archive / "1930/a.csv").read_text() == COLD_STATION_FILE and sum(
        network.requests().values()
    ) == 4


def test_download_logs_progress_while_running(spark, roots, archive, tmp_path, caplog):
    network = make_fake_network(
        tmp_path / "log",
        {f"{n}.csv": [(503, "busy"), (200, COLD_STATION_FILE)] for n in range(8)},
    )
    progress_path = str(tmp_path / "progress")
    progress_counts = []

    def compute_totals() -> tuple:
        start_download_metrics(
            read_download_log_stream(spark, str(archive)), progress_path
        ).awaitTermination()
        return tuple(read_progress(spark, progress_path).groupBy().sum().first())

    def record_progress_and_fetch(requests_df):
        progress_counts.append(compute_totals()[0] or 0)
        return network.fetch(requests_df)

    fetchers = {"fetch": record_progress_and_fetch, "fetch_listings": network.fetch}
    with caplog.at_level("INFO", "skyledger"):
        download_archive(roots, str(archive), 1930, 1930, reports=2, **fetchers)
    assert progress_counts[0] == 0 < progress_counts[1] < 8 and compute_totals() == (
        8,
        8,
        0,
        8 * len(COLD_STATION_FILE),
    )
    assert (
        f"fetched {progress_counts[1]} of 8 files" in caplog.text
        and "8 of 8 files (100%)" in caplog.text
    )


def test_reconcile_reports_discrepancies_and_fetches_only_listings(
    roots, archive, tmp_path
):
    files = {
        "intact": [(200, COLD_STATION_FILE)],
        "damaged": [(200, COLD_STATION_FILE[:-1])],
        "unlisted": [(200, COLD_STATION_FILE)],
    }
    download_archive(
        roots,
        str(archive),
        1930,
        1930,
        fetch=make_fake_network(tmp_path / "1", files).fetch,
    )
    write_tree(archive, {"1931/plain": COLD_STATION_FILE})
    listings = {
        1930: [(200, make_listing_page("intact", "damaged", "missing"))],
        1931: [(200, make_listing_page("plain"))],
        1932: [(404, "")],
        1933: [(503, "")],
        1934: [(200, "<h1>Error</h1>")],
    }
    network = FakeNetwork(
        tmp_path / "2",
        {f"{BASE_URL}{year}/": attempts for year, attempts in listings.items()},
    )
    years_df, discrepancies_df = reconcile_archive(
        roots, str(archive), 1930, 1934, network.fetch
    )
    assert collect_sorted_tuples(
        years_df, "year", "listing", "n_stored", "n_intact", "complete"
    ) == [
        (1930, "read", 3, 1, False),
        (1931, "read", 1, 1, True),
        (1932, "absent", 0, None, False),
        (1933, "unanswered", 0, None, False),
        (1934, "unusable", 0, None, False),
    ]
    states = ["damaged", "missing", "unlisted"]
    assert collect_sorted_tuples(discrepancies_df) == [
        (f"{BASE_URL}1930/{state}", state) for state in states
    ]
    assert set(network.requests()) == {f"{year}/" for year in listings}
