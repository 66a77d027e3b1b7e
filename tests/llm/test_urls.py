"""All URLs in these tests are synthetic."""

from __future__ import annotations

import re

from reelhouse.llm import queries
from reelhouse.llm.tables import read_table
from reelhouse.llm.urls import SOFT_TERMS, STRICT_TERMS, Rule, Vocabulary, classify_urls
from reelhouse.session import create_small_dataframe
from tests.helpers import assert_rows_equal, get_query_plan, rows_of
from tests.llm.corpus import add_extra_columns


def create_pages_df(spark, urls):
    return create_small_dataframe(spark, [(url,) for url in urls], "url string")


def test_blocks_on_one_strict_term_or_multiple_distinct_whole_word_soft_terms(spark):
    expected = [
        ("http://a.test/XXX/1", ["xxx"], [], 0.0, "block"),
        ("http://a.test/?q=%76iagra", ["viagra"], [], 0.0, "block"),
        ("http://specialist.test/sussex/alphabet", [], [], 0.0, "allow"),
        ("http://casino.test/casino-casino", [], ["casino"], 1.0, "allow"),
        ("http://cheap-pills4u.test", [], ["cheap", "pills"], 2.0, "block"),
        ("http://a.test/buy_cheap", [], ["buy", "cheap"], 1.5, "allow"),
        ("free/buy_cheap", [], ["buy", "cheap", "free"], 2.0, "block"),
        ("http://a.test/ébet/betting", [], ["betting"], 1.0, "allow"),
        (f"http://a.test/{'page/' * 100_000}porn", ["porn"], [], 0.0, "block"),
    ]
    classified = classify_urls(create_pages_df(spark, [url for url, *_ in expected]))
    assert_rows_equal(
        classified.select("url", "strict_terms", "soft_terms", "soft_score", "verdict"),
        expected,
    )


def test_classifies_hand_labelled_urls(spark):
    blocked_urls = """
        roulette-and-blackjack.test best-casinos.test/jackpots sportsbook.test/parlays bookies.test/wagers/today
        bingo-bonus.test a.test/?q=free+bets pokies.test/win/free-spins onlinepoker.test win-lotto.test casinobonus.test
        sexy-escorts.test a.test/erotic/nudes sexcams.test a.test/pornstars fetish.test/hookups a.test/nude_webcams
        cheapest-tramadol.test payday-loans.test
    """.split()
    allowed_urls = """
        news.test/same-sex-marriage-wins school.test/adult-education/free clinic.test/free-slots a.test/naked-mole-rat
        help.test/gambling-addiction films.test/casino-royale sussex.test/alphabets cars.test/ford-escort/buy
        sport.test/win-against-the-odds a.test/nobel-prize-winners diy.test/paint-stripper a.test/visa-lottery-winners
        health.test/pharmacy/opening-hours a.test/carbon-dating town.test/free-webcams a.test/firm-bets-on-wind
    """.split()
    expected = [
        (f"https://{url}", "block" if url in blocked_urls else "allow")
        for url in (*blocked_urls, *allowed_urls)
    ]
    assert_rows_equal(
        classify_urls(create_pages_df(spark, [url for url, _ in expected])).select(
            "url", "verdict"
        ),
        expected,
    )


def test_longest_matching_rule_applies_and_overrides_vocabulary(spark):
    rules = [
        Rule("allow", "org", "/"),
        Rule("block", "Site.org", "/es/"),
        Rule("allow", "tie.net"),
        Rule("block", "tie.net"),
    ]
    expected = [
        (
            "https://WWW.Site.ORG/es/A?x=/b#c",
            "www.site.org",
            "/es/A",
            "site.org/es/",
            "block",
        ),
        ("https://site.org/ES/xxx", "site.org", "/ES/xxx", "org/", "allow"),
        ("https://mysite.org/es/", "mysite.org", "/es/", "org/", "allow"),
        ("https://site.org?/es/xxx", "site.org", "", None, "block"),
        ("https://tie.net", "tie.net", "", "tie.net", "block"),
        ("x://u@É.org:80/a\nb://c", "u@É.org:80", "/a\nb://c", None, "allow"),
        ("site.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = add_extra_columns(
        create_pages_df(spark, [url for url, *_ in expected]),
        "host",
        "verdict",
        "soft_score",
        "other",
    )
    classified = classify_urls(pages, rules).select(
        "url", "host", "path", "rule", "verdict", "other"
    )
    assert_rows_equal(classified, [(*row, "other") for row in expected])


def test_empty_input_and_empty_vocabulary(spark):
    assert classify_urls(create_pages_df(spark, [])).collect() == []
    assert (
        classify_urls(create_pages_df(spark, ["xxx"]), vocabulary=Vocabulary((), {}))
        .first()
        .verdict
        == "allow"
    )


def test_corpus_report_prunes_html_column_and_avoids_shuffle(spark, corpus):
    def classify_reference(url):
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        matching_rules = [
            rule
            for rule in queries.URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        if rule := max(matching_rules, key=lambda rule: len(rule.name), default=None):
            return host, path, rule.name, rule.verdict
        terms = {
            *re.findall("[a-z]+", url.lower()),
            *re.findall("(?<![a-z])(?=([a-z]+[-_+ ][a-z]+))", url.lower()),
        }
        blocked = (
            terms & set(STRICT_TERMS)
            or sum(SOFT_TERMS.get(term, 0) for term in terms) >= 2
        )
        return host, path, None, "block" if blocked else "allow"

    report = queries.url_verdicts(spark, corpus)
    urls = rows_of(read_table(spark, corpus, "pages").select("page_id", "url"))
    assert_rows_equal(
        report.select(report.columns[:5]),
        [(page_id, *classify_reference(url)) for page_id, url in urls],
    )
    assert "html" not in get_query_plan(report) and "Exchange" not in get_query_plan(
        report
    )
