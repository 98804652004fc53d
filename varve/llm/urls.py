"""URL filtering by host and path rules, with a weighted term blocklist as the fallback."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, translate, when

from varve.llm.batches import add_arrow_columns, sanitize_text

HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
HITS_SCHEMA = "strict_hits int, soft_terms int, soft_weight double, terms array<string>"

# Terms that are enough on their own to flag an adult, gambling, drug or piracy site.
STRICT_TERMS = (
    "casino",
    "casinos",
    "cialis",
    "hentai",
    "keygen",
    "porn",
    "porno",
    "viagra",
    "warez",
    "xxx",
)
# Terms that are suspicious only in combination. Common words have the lowest weight.
SOFT_TERMS = {
    **dict.fromkeys(
        [
            "bonus",
            "buy",
            "cash",
            "cheap",
            "click",
            "farm",
            "free",
            "hot",
            "track",
            "win",
            "x",
        ],
        0.5,
    ),
    **dict.fromkeys(
        [
            "ads",
            "adult",
            "bet",
            "bets",
            "crack",
            "dating",
            "loans",
            "lottery",
            "pills",
            "spam",
        ],
        1.0,
    ),
    **dict.fromkeys(
        ["betting", "escort", "jackpot", "nude", "payday", "poker", "sex", "slots"], 1.5
    ),
}


class UrlRule(NamedTuple):
    """An allow or block rule for a lowercase host and its subdomains, limited to the path prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class TermBlocklist:
    """Blocks a URL with a strict term, or with ``min_soft_terms`` distinct soft terms reaching ``min_soft_weight``."""

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_terms: int = 2
    min_soft_weight: float = 1.5

    def automaton(self) -> ahocorasick.Automaton:
        """Build an Aho-Corasick automaton that finds all terms in one scan, with their weights (None if strict)."""
        automaton = ahocorasick.Automaton()
        for term, weight in [*self.soft.items(), *dict.fromkeys(self.strict).items()]:
            automaton.add_word(term.lower(), (term.lower(), weight))
        automaton.make_automaton()
        return automaton


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    vocabulary: TermBlocklist = TermBlocklist(),
    *,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, the ``verdict`` and the columns of ``HITS_SCHEMA``.

    The host follows the first "://" and is lowercased (ASCII only); the path excludes any query or fragment.
    Both are empty for a null URL or one without "://". The longest matching rule takes precedence; ties go to the
    longer host, then to a block rule. If no rule matches, ``vocabulary`` determines the verdict. Its terms are matched
    against the full URL, percent-decoded and lowercased, and count only when not adjacent to a letter, so "sex"
    does not match "essex". A null or empty URL is allowed. No shuffle is needed.
    """
    url = sanitize_text(url_col)
    host = translate(
        regexp_extract(url, HOST_AND_PATH, 1), ascii_uppercase, ascii_lowercase
    )
    with_hits = add_arrow_columns(
        pages, [url], partial(_count_terms, vocabulary.automaton()), HITS_SCHEMA
    )
    parsed = with_hits.withColumns(
        {"host": host, "path": regexp_extract(url, HOST_AND_PATH, 2)}
    )

    is_soft_match = (col("soft_terms") >= vocabulary.min_soft_terms) & (
        col("soft_weight") >= vocabulary.min_soft_weight
    )
    term_verdict = when((col("strict_hits") > 0) | is_soft_match, "block").otherwise(
        "allow"
    )
    ranked_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    rule_names = [
        when(_matches_rule(rule), rule.host + rule.path) for rule in ranked_rules
    ]
    rule_verdicts = [when(_matches_rule(rule), rule.verdict) for rule in ranked_rules]
    return parsed.withColumns(
        {
            "rule": coalesce(*rule_names, lit(None).cast("string")),
            "verdict": coalesce(*rule_verdicts, term_verdict),
        }
    )


def _matches_rule(rule: UrlRule) -> Column:
    in_domain = (col("host") == rule.host) | col("host").endswith(f".{rule.host}")
    return in_domain & col("path").startswith(rule.path)


def _find_whole_terms(
    automaton: ahocorasick.Automaton, url: str
) -> list[tuple[str, float | None]]:
    text = f" {unquote(url).lower()} "
    return [
        (term, weight)
        for end_index, (term, weight) in (
            automaton.iter(text) if len(automaton) else ()
        )
        if not text[end_index - len(term)].isalpha()
        and not text[end_index + 1].isalpha()
    ]


def _count_terms(automaton: ahocorasick.Automaton, urls: pa.Array) -> list[tuple]:
    rows = []
    for url in urls.to_pylist():
        hits = _find_whole_terms(automaton, url)
        soft_hits = {term: weight for term, weight in hits if weight is not None}
        rows.append(
            (
                sum(weight is None for _, weight in hits),
                len(soft_hits),
                sum(soft_hits.values()),
                sorted(dict(hits)),
            )
        )
    return list(zip(*rows))
