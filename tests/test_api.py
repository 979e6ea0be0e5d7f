"""Tests for authentication, retries, rate limiting and landing responses, using a fake API. All secrets are dummy values."""

import email.message
import io
import json
import re
import urllib.error
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pytest

from stridelake.plans import extract, monitor
from stridelake.sources import api, extraction
from stridelake.sources.api import (
    AccountSession,
    ApiSettings,
    CredentialFolder,
    RateLimiter,
    ApiResponse,
    Request,
)
from stridelake.sources.tables import Tables
from tests.helpers import assert_rows_equal, append_rows, collect_rows, write_tables
from tests.plain.reading import to_bronze_row

START_TIME = datetime(2024, 7, 1, tzinfo=UTC)


@pytest.fixture
def settings(tmp_path):
    Path(tmp_path, "credentials").mkdir()
    for account_id in (1, 2, 3, 4):
        secrets = {
            "client_id": "app",
            "client_secret": "made-up-secret",
            "refresh_token": f"made-up-refresh-{account_id}",
        }
        Path(tmp_path, "credentials", f"{account_id}.jsonl").write_text(
            json.dumps(secrets)
        )
    folder = CredentialFolder(f"{tmp_path}/credentials")
    return ApiSettings(
        "https://api.example.invalid",
        "https://api.example.invalid/token",
        folder,
        requests_per_second=1e6,
    )


@pytest.fixture
def clock(monkeypatch):
    """Provide a fake clock that advances only when ``time.sleep`` is called."""
    now = [0.0]
    monkeypatch.setattr(api.time, "monotonic", lambda: now[0])
    monkeypatch.setattr(
        api.time, "sleep", lambda seconds: now.append(now.pop() + seconds)
    )
    return now


def make_token_response(access_token, refresh_token="made-up-refresh-1"):
    return ApiResponse(
        200, json.dumps({"access_token": access_token, "refresh_token": refresh_token})
    )


def make_scripted_session(settings, clock, responses):
    """Return a signed-in session that receives ``responses`` in order, and its log of (time, request) pairs."""
    request_log, responses = [], iter(responses)
    settings = replace(
        settings,
        send=lambda request: request_log.append((clock[0], request)) or next(responses),
    )
    session = AccountSession(settings, RateLimiter(settings), 1, "app")
    session.sign_in()
    return session, request_log


def test_retries_with_backoff_and_records_every_attempt(settings, clock):
    failures = [
        ApiResponse(None, None),
        ApiResponse(503, "busy"),
        ApiResponse(429, "slow down", retry_after_seconds=60),
    ]
    session, request_log = make_scripted_session(
        settings, clock, [make_token_response("a"), *failures, ApiResponse(200, "{}")]
    )
    assert [attempt.reply.status for attempt in session.get("/x")] == [
        None,
        503,
        429,
        200,
    ]
    assert [round(sent_at) for sent_at, _ in request_log[1:]] == [0, 1, 3, 63]


def test_stops_at_max_attempts_and_does_not_retry_404(settings, clock):
    session, _ = make_scripted_session(
        replace(settings, max_attempts=3),
        clock,
        [make_token_response("a"), *[ApiResponse(500, "")] * 3, ApiResponse(404, "")],
    )
    assert [len(session.get(path)) for path in ("/x", "/y")] == [3, 1]


def test_expired_token_is_refreshed_once_with_rotated_refresh_token(settings, clock):
    responses = [
        make_token_response("made-up-old", "made-up-rotated"),
        ApiResponse(401, ""),
        make_token_response("made-up-new", "made-up-rotated"),
        ApiResponse(401, ""),
    ]
    session, request_log = make_scripted_session(settings, clock, responses)
    assert len(session.get("/x")) == 2
    used_tokens = [
        request.token or request.form["refresh_token"] for _, request in request_log
    ]
    assert used_tokens == [
        "made-up-refresh-1",
        "made-up-old",
        "made-up-rotated",
        "made-up-new",
    ]
    assert "made-up" not in repr(request_log) + repr(settings)


def test_rate_limit_is_split_across_connections(settings, clock):
    session, request_log = make_scripted_session(
        replace(settings, requests_per_second=2, connections=8),
        clock,
        [make_token_response("a"), *[ApiResponse(200, "")] * 2],
    )
    session.get("/x")
    session.get("/y")
    assert [sent_at for sent_at, _ in request_log] == [0, 4, 8]


def test_http_sends_bearer_token_and_converts_errors_to_responses(monkeypatch):
    headers = email.message.Message()
    sent_requests = []
    headers["Retry-After"] = "7"
    errors = iter(
        [
            urllib.error.HTTPError("", 429, "", headers, io.BytesIO("é".encode())),
            TimeoutError(),
        ]
    )

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        raise next(errors)

    monkeypatch.setattr(api.urllib.request, "urlopen", fake_urlopen)
    assert api.send_over_http(
        Request("https://api.example.invalid/x", token="made-up")
    ) == ApiResponse(429, "é", 7)
    assert api.send_over_http(
        Request("https://api.example.invalid/token", form={"a": "b"})
    ) == ApiResponse(None, None)
    assert (
        sent_requests[0].get_method(),
        sent_requests[0].get_header("Authorization"),
    ) == ("GET", "Bearer made-up")
    assert (sent_requests[1].get_method(), sent_requests[1].data) == (
        "POST",
        b'{"a": "b"}',
    )


def test_settings_report_missing_environment_variables(monkeypatch):
    monkeypatch.delenv("STRIDELAKE_TOKEN_URL", raising=False)
    with pytest.raises(RuntimeError, match="STRIDELAKE_TOKEN_URL"):
        ApiSettings.from_environment()


def make_small_api(log_file):
    """Return a fake API where account 1 has 25 activities, account 2 has one, and account 3 fails to sign in."""
    failed_once = set()

    def send(request):
        with open(log_file, "a") as log:
            log.write(request.url + "\n")
        if request.form:
            account_id = request.form["refresh_token"][-1]
            return (
                ApiResponse(400, "made-up-secret is wrong")
                if account_id == "3"
                else ApiResponse(200, f'{{"access_token":"made-up-{account_id}"}}')
            )
        ids = list(range(100, 125)) if request.token == "made-up-1" else [200]
        if page_match := re.search(r"page=(\d+)&per_page=(\d+)", request.url):
            page, size = map(int, page_match.groups())
            return ApiResponse(
                200,
                json.dumps(
                    [
                        {"id": activity_id}
                        for activity_id in ids[(page - 1) * size : page * size]
                    ]
                ),
            )
        if request.url.endswith("/103") and not failed_once:
            failed_once.add(request.url)
            return ApiResponse(503, "busy")
        return ApiResponse(200, f'{{"id":{request.url.rpartition("/")[2]}}}')

    return send


@pytest.fixture
def accounts(spark, tmp_path):
    rows = [
        (
            account_id,
            account_id,
            "app",
            START_TIME,
            START_TIME if account_id == 4 else None,
        )
        for account_id in (1, 2, 3, 4, 5)
    ]
    return write_tables(
        tmp_path / "data",
        {
            "accounts": rows,
            "activity_detail_bronze": [to_bronze_row({"id": 124}, START_TIME)],
        },
    )


def test_extraction_paginates_and_retries_without_duplicate_requests_or_leaked_secrets(
    spark, settings, accounts, tmp_path
):
    paginated_settings = replace(
        settings,
        send=make_small_api(f"{tmp_path}/log"),
        max_pages=9,
        first_backoff_seconds=0.001,
    )
    report_df = extract.extract_from_live_api(
        spark, accounts, f"{tmp_path}/landed", api=paginated_settings, skip_stored=True
    )
    assert_rows_equal(
        report_df.select(
            "account_id", "signed_in", "listed", "accepted", "unanswered", "retries"
        ),
        [
            (1, True, 25, 24, 1, 1),
            (2, True, 1, 1, 0, 0),
            (3, False, 0, 0, 0, 0),
            (5, False, 0, 0, 0, 0),
        ],
    )
    requested_urls = Path(tmp_path, "log").read_text()
    assert (requested_urls.count("/activities/"), requested_urls.count("?page=")) == (
        26,
        6,
    )
    assert "made-up" not in requested_urls + repr(
        [collect_rows(table) for table in Tables(spark, f"{tmp_path}/landed").traffic]
    )


def test_repeated_syncs_append_traffic_and_load_only_current_batch(
    spark, settings, accounts, tmp_path
):
    single_page_settings = replace(
        settings, send=make_small_api(f"{tmp_path}/log"), first_backoff_seconds=0.001
    )
    expected_ids = [(str(activity_id),) for activity_id in [*range(100, 110), 200]]
    for _ in range(2):
        assert_rows_equal(
            extract.sync_activities(
                spark, accounts, accounts, api=single_page_settings
            ).select("id"),
            expected_ids,
        )
    assert_rows_equal(
        extract.export_bronze_table(spark, accounts, f"{tmp_path}/export").select("id"),
        expected_ids * 2,
    )
    for table, expected_count in zip(Tables(spark, accounts).traffic, (8, 4, 24)):
        assert (
            table.count()
            == table.select(table.columns[0]).distinct().count()
            == expected_count
        )


def test_respects_long_retry_after(settings, clock):
    session, request_log = make_scripted_session(
        settings,
        clock,
        [
            make_token_response("a"),
            ApiResponse(429, "", retry_after_seconds=3600),
            ApiResponse(200, "{}"),
        ],
    )
    session.get("/x")
    assert round(request_log[-1][0]) == 3600


def test_failed_reauthentication_records_all_activity_ids_and_sign_in_attempts(
    spark, settings, accounts, tmp_path
):
    default_send = make_small_api(f"{tmp_path}/log")
    log = tmp_path / "log"

    def fail_sign_in_after_listing(request):
        has_listed = log.exists() and "?page=" in log.read_text()
        return (
            ApiResponse(503, "busy")
            if request.form and has_listed
            else default_send(request)
        )

    flaky_settings = replace(
        settings,
        send=fail_sign_in_after_listing,
        max_attempts=2,
        first_backoff_seconds=0.001,
    )
    landing = Tables(spark, f"{tmp_path}/landed")
    traffic = extraction.extract(
        Tables(spark, accounts).accounts.filter("account_id = 1"),
        flaky_settings,
        landing,
    )
    assert_rows_equal(
        traffic.details.select("activity_id", "status"),
        [(activity_id, 401) for activity_id in range(100, 110)],
    )
    assert_rows_equal(
        landing.read("extra_sign_ins").select("account_id", "status"), [(1, 503)] * 2
    )
    append_rows(landing.folder, "accounts", [])
    assert_rows_equal(
        monitor.api_quota_usage(spark, landing.folder).selectExpr("sum(sign_ins)"),
        [(3,)],
    )


def test_single_task_per_account_prevents_concurrent_token_rotation(
    spark, settings, accounts, tmp_path
):
    def serve_unlimited_pages(request):
        if request.form:
            with open(tmp_path / "sign_ins", "a") as log:
                log.write(request.form["refresh_token"] + "\n")
            return ApiResponse(
                200,
                json.dumps(
                    {
                        "access_token": "a",
                        "refresh_token": request.form["refresh_token"] + "+",
                    }
                ),
            )
        page_match = re.search(r"\?page=(\d+)", request.url)
        return ApiResponse(200, f'[{{"id":{page_match[1]}}}]' if page_match else "{}")

    paginated_settings = replace(settings, send=serve_unlimited_pages, max_pages=300)
    accounts_df = Tables(spark, accounts).accounts
    traffic = extraction.extract(
        accounts_df.filter("account_id = 1"),
        paginated_settings,
        Tables(spark, f"{tmp_path}/landed"),
    )
    assert traffic.details.count() == 300
    assert (tmp_path / "sign_ins").read_text().split() == [
        "made-up-refresh-1",
        "made-up-refresh-1+",
    ]
