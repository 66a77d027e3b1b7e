"""Filter web pages by URL, applying explicit rules first and then a weighted vocabulary of blocklist terms."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from string import ascii_lowercase, ascii_uppercase
from typing import Literal
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.url_terms import SOFT_TERMS, STRICT_TERMS


@dataclass(frozen=True)
class Vocabulary:
    """Blocks on one `strict` term, or on two or more distinct `soft` terms whose total weight reaches `soft_limit`."""

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    soft_limit: float = 2.0


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError('a verdict must be "allow" or "block"')

    @property
    def name(self) -> str:
        return self.host.lower() + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return (
            (host == self.host.lower()) | host.endswith(f".{self.host.lower()}")
        ) & path.startswith(self.path)


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule] = (), vocabulary: Vocabulary | None = None
) -> DataFrame:
    """Add a `verdict` of "allow" or "block" for each row's `url`, along with match details. Requires no shuffle.

    `host` runs from the first `://` to the next slash, `?` or `#`, with A-Z lowercased, and `path` from there to `?`
    or `#`. The longest matching `rule` takes precedence, and block rules win ties. If no rule matches, the verdict is
    based on the vocabulary: the distinct `strict_terms` and `soft_terms` matched, and the latter's `soft_score`.

    Terms are matched case-insensitively against the whole percent-decoded URL. A term matches only if no letter is
    adjacent to it, so "sex" matches in "sex-shop" and "sex4u" but not in "sussex".

    A URL that is null or has no `://` has an empty host and path, and a null URL is allowed. Each row is classified
    independently. Existing columns with any of the seven output names are overwritten.
    """
    vocabulary = vocabulary or Vocabulary()
    url, url_pattern = F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)"
    host = F.translate(
        F.regexp_extract(url, url_pattern, 1), ascii_uppercase, ascii_lowercase
    )
    parsed_df = pages.withColumns(
        {"host": host, "path": F.regexp_extract(url, url_pattern, 2)}
    )

    rules_by_priority = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    rule_matches = [
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            F.array(F.lit(rule.name), F.lit(rule.verdict)),
        )
        for rule in rules_by_priority
    ]
    # `rule` and `verdict` temporarily hold the raw match results from which the output columns are derived.
    intermediate_cols = {
        "rule": F.coalesce(*rule_matches, F.lit(None).cast("array<string>")),
        "verdict": _match_terms(url, vocabulary),
    }
    rule, terms = F.col("rule"), F.col("verdict")
    is_spam = (F.size(terms["soft_terms"]) > 1) & (
        terms["soft_score"] >= vocabulary.soft_limit
    )
    term_verdict = F.when(
        (F.size(terms["strict_terms"]) > 0) | is_spam, "block"
    ).otherwise("allow")
    term_cols = {
        name: terms[name] for name in ("strict_terms", "soft_terms", "soft_score")
    }
    return parsed_df.withColumns(intermediate_cols).withColumns(
        {"rule": rule[0], "verdict": F.coalesce(rule[1], term_verdict), **term_cols}
    )


def _match_terms(url_col: Column, vocabulary: Vocabulary) -> Column:
    strict_terms = {term.lower() for term in vocabulary.strict}
    weights = {term.lower(): float(weight) for term, weight in vocabulary.soft.items()}

    def find_whole_word_matches(automaton: ahocorasick.Automaton, url: str) -> set[str]:
        url = f" {unquote(url).lower()} "
        matches = automaton.iter(url) if len(automaton) else ()
        return {
            term
            for end, term in matches
            if not (url[end - len(term)].isalpha() or url[end + 1].isalpha())
        }

    @F.arrow_udf(
        "strict_terms array<string>, soft_terms array<string>, soft_score double"
    )
    def match_vocabulary(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in {*strict_terms, *weights}:
            automaton.add_word(term, term)
        automaton.make_automaton()
        terms_type = pa.list_(pa.string())
        result_type = pa.struct(
            {
                "strict_terms": terms_type,
                "soft_terms": terms_type,
                "soft_score": pa.float64(),
            }
        )
        for urls in batches:
            results = []
            for url in urls.to_pylist():
                matched_terms = find_whole_word_matches(automaton, url)
                soft_matches = sorted(matched_terms - strict_terms)
                results.append(
                    (
                        sorted(matched_terms & strict_terms),
                        soft_matches,
                        sum(map(weights.get, soft_matches)),
                    )
                )
            yield pa.array(results, result_type)

    return match_vocabulary(url_col)
