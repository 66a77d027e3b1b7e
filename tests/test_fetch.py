"""Tests for fetching metadata from stub services that run inside Spark tasks. The API key and URL are fake."""

from __future__ import annotations

import io
import time
import urllib.error
import urllib.parse
import urllib.response
import uuid
from functools import partial

import pytest

from reelhouse.operators.enrichment import build_lookup_requests
from reelhouse.plans.csv_load import load_csv
from reelhouse.plans.fetch import fetch_replies
from reelhouse.plans.full_load import LoadOptions
from reelhouse.session import create_small_dataframe
from reelhouse.sources.service import MetadataService, create_http_service, redact
from reelhouse.sources.store import Transaction
from tests import example
from tests.helpers import assert_rows_equal

URL = "https://films.invalid/"
API_KEY = "made up+key"


def requests_for(spark, titles, year=None):
    return build_lookup_requests(
        create_small_dataframe(
            spark, [(title, year) for title in titles], "title string, release_year int"
        )
    )


@pytest.fixture
def call_log(tmp_path):
    """Return a factory for stub services with a fixed HTTP status, and a function that lists the requested titles."""
    log_dir = tmp_path / "calls"
    log_dir.mkdir()

    def make_service(status):
        def call(request, timeout):
            (log_dir / uuid.uuid4().hex).write_text(request["lookup_title"])
            return status, "{}"

        return MetadataService(call)

    return make_service, lambda: sorted(path.read_text() for path in log_dir.iterdir())


def test_http_service_builds_requests_and_records_responses_and_errors(spark, store):
    def fake_urlopen(url, timeout):
        params = dict(urllib.parse.parse_qsl(urllib.parse.urlsplit(url).query))
        if params["t"] == "Busy":
            raise urllib.error.HTTPError(url, 503, "busy", {}, io.BytesIO(b"later"))
        if params["t"] == "Down":
            raise ConnectionError(f"no route to {url}")
        body = " ".join(
            [
                str(timeout),
                *(f"{name}:{value}" for name, value in sorted(params.items())),
            ]
        )
        return urllib.response.addinfourl(io.BytesIO(body.encode()), {}, url, 200)

    requests_df = requests_for(spark, ["Busy", "Down", "Zero"], 0).union(
        requests_for(spark, ["É & Co (1995)"], 1995)
    )
    assert_rows_equal(
        fetch_replies(
            requests_df, create_http_service(URL, API_KEY, fake_urlopen), store
        ).drop("reply_id"),
        [
            (
                "É & Co",
                1995,
                False,
                200,
                f"15 apikey:{API_KEY} r:json t:É & Co type:movie y:1995",
                None,
            ),
            (
                "Zero",
                None,
                False,
                200,
                f"15 apikey:{API_KEY} r:json t:Zero type:movie",
                None,
            ),
            ("Busy", None, False, 503, "later", None),
            (
                "Down",
                None,
                True,
                None,
                None,
                f"ConnectionError: no route to {URL}?apikey=***&t=Down&type=movie&r=json",
            ),
        ],
    )


def test_base_url_query_parameters_are_preserved():
    def echo_url(url, timeout):
        return urllib.response.addinfourl(io.BytesIO(url.encode()), {}, url, 200)

    request = {
        "lookup_title": "A",
        "lookup_year": None,
        "lookup_type": "movie",
        "reply_format": "json",
    }
    assert create_http_service(f"{URL}?v=1", "k", echo_url).call(request, 1) == (
        200,
        f"{URL}?v=1&apikey=k&t=A&type=movie&r=json",
    )


def test_timeout_is_enforced_when_service_ignores_it(spark, store):
    slow_service = MetadataService(lambda request, timeout: time.sleep(5))
    responses_df = fetch_replies(
        requests_for(spark, ["A"]), slow_service, store, timeout=0.1
    )
    assert_rows_equal(
        responses_df.select("failed", "error"),
        [(True, "TimeoutError: no reply within 0.1 seconds")],
    )


def test_timed_out_calls_count_towards_concurrency_limit(spark, store, tmp_path):
    def hang(request, timeout):
        (tmp_path / f"{uuid.uuid4().hex}.call").touch()
        time.sleep(5)

    responses_df = fetch_replies(
        requests_for(spark, "ABCDEF"),
        MetadataService(hang),
        store,
        tasks=1,
        calls_per_task=2,
        timeout=0.2,
    )
    assert (
        responses_df.filter("failed").count() == 6
        and len(list(tmp_path.glob("*.call"))) == 2
    )


def test_batch_size_stays_bounded_with_many_batches(
    spark, store, call_log, monkeypatch
):
    def interrupt_publish(transaction):
        raise InterruptedError

    make_service, get_requested_titles = call_log
    monkeypatch.setattr(Transaction, "publish", interrupt_publish)
    with pytest.raises(InterruptedError):
        fetch_replies(
            requests_for(spark, map(str, range(6_000))),
            make_service(200),
            store,
            wave_size=20,
        )
    assert 0 < len(get_requested_titles()) < 40


def test_resumed_fetch_sends_only_pending_requests(spark, store, call_log, monkeypatch):
    def publish_then_interrupt(transaction, publish=Transaction.publish):
        publish(transaction)
        raise InterruptedError

    make_service, get_requested_titles = call_log
    titles = [f"Film {i:02d}" for i in range(30)]
    fetch = partial(
        fetch_replies,
        requests_for(spark, titles * 2),
        make_service(200),
        store,
        wave_size=10,
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Transaction, "publish", publish_then_interrupt)
        fetch()
    assert 0 < len(get_requested_titles()) < len(titles)

    assert_rows_equal(fetch().select("lookup_title"), [(title,) for title in titles])
    assert get_requested_titles() == titles


def test_retries_are_opt_in_and_limited_to_failed_requests(spark, store, call_log):
    make_service, get_requested_titles = call_log
    fetch_replies(requests_for(spark, ["Refused"]), make_service(404), store)
    requests_df = requests_for(spark, ["Refused", "Unknown"])
    fetch_replies(requests_df, make_service(200), store)
    assert get_requested_titles() == ["Refused", "Unknown"]

    responses_df = fetch_replies(
        requests_df, make_service(200), store, retry_failures=True
    )
    assert get_requested_titles() == ["Refused", "Refused", "Unknown"]
    assert_rows_equal(
        responses_df.select("lookup_title", "status"),
        [("Refused", 200), ("Unknown", 200)],
    )


def test_load_fetches_metadata_from_service(spark, store, example_files, tmp_path):
    responses = {
        (title, year): (status, body)
        for _, title, year, status, body in example.RESPONSES
    }
    service = MetadataService(
        lambda request, timeout: responses[
            request["lookup_title"], request["lookup_year"]
        ]
    )
    fetch = partial(fetch_replies, service=service, store=store)
    snapshot = load_csv(
        spark, *example_files, str(tmp_path / "loaded"), fetch, LoadOptions(["movies"])
    )
    assert_rows_equal(snapshot.read("movies"), example.EXPECTED_TABLES["movies"])


def test_secrets_are_redacted_in_plain_and_url_encoded_forms():
    text = "made up+key, made+up%2Bkey, made%20up%2Bkey, ?token=other&t=A"
    assert redact(text, [API_KEY, ""]) == "***, ***, ***, ?token=***&t=A"
    assert API_KEY not in repr(create_http_service(URL, API_KEY))
