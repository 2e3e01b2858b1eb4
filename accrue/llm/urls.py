"""Allow or block pages by URL, using explicit rules first and then a weighted term blocklist."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
)

from accrue.llm.arrays import apply_text_kernel
from accrue.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# A single match on any of these terms flags a URL as adult, gambling, drug or piracy spam.
STRICT_TERMS = (
    "camgirl camgirls casino casinos cialis hentai keygen porn porno sportsbook viagra warez xxx"
).split()
# Soft terms: suggestive terms have weight 2, and weak terms, which only add evidence, weight 1.
SUGGESTIVE_TERMS = (
    "ads adult bet bets betting escort escorts gambling jackpot nude payday pills poker replica"
    " roulette sex sexy slots spam torrent"
).split()
WEAK_TERMS = (
    "bonus buy cash cheap click crack dating discount farm free girls hot loan loans pharmacy promo"
    " track tracker webcam win x"
).split()
SOFT_TERMS = dict.fromkeys(SUGGESTIVE_TERMS, 2) | dict.fromkeys(WEAK_TERMS, 1)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_RULES_TYPE = "array<struct<verdict:string, host:string, path:string>>"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


@dataclass(frozen=True)
class TermBlocklist:
    """A weighted blocklist of URL terms.

    A URL is blocked if it contains any strict term, or at least ``soft_terms`` distinct soft terms
    with a total weight of at least ``soft_weight``. A term matches only when it is not adjacent to
    a letter, so ``sex`` does not match ``essex``. URLs are percent-decoded and lowercased first.
    """

    strict: Collection[str] = tuple(STRICT_TERMS)
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    soft_terms: int = 2
    soft_weight: float = 3

    def search(self, url: Column | str) -> Column:
        """Return a struct of the distinct ``terms`` in a URL and whether it is ``rejected``."""
        return apply_text_kernel(
            self._search_all, "terms array<string>, rejected boolean", url
        )

    def _search_all(self, urls: pa.Array) -> pa.Array:
        result_type = pa.struct(
            [("terms", pa.list_(pa.string())), ("rejected", pa.bool_())]
        )
        return pa.array(
            [self._search(url.decode()) for url in urls.to_pylist()], result_type
        )

    def _search(self, url: str) -> tuple[list[str], bool]:
        text = f" {unquote(url).lower()} "
        matches = {
            term: weight
            for end, (term, weight) in (
                self._automaton.iter(text) if self._automaton else ()
            )
            if not text[end - len(term)].isalpha()
            and not text[end + 1 : end + 2].isalpha()
        }
        if None in matches.values():
            return sorted(matches), True
        return (
            sorted(matches),
            len(matches) >= self.soft_terms
            and sum(matches.values()) >= self.soft_weight,
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """An Aho-Corasick automaton to match all terms in one pass. Strict terms weigh ``None``."""
        automaton = ahocorasick.Automaton()
        for term, weight in {**self.soft, **dict.fromkeys(self.strict)}.items():
            automaton.add_word(term.lower(), (term.lower(), weight))
        automaton.make_automaton()
        return automaton


def classify_url(
    url: Column | str,
    rules: Sequence[UrlRule] = (),
    blocklist: TermBlocklist = TermBlocklist(),
) -> Column:
    """Return a struct of a URL's ``host``, ``path``, ``rule``, ``verdict`` and matched ``terms``.

    The longest matching rule determines the verdict, with ties going to the first rule. If none
    matches, ``rule`` is null and the blocklist decides. A URL that is null or has no ``://`` gets
    an empty host and path. Because this is a column expression, duplicate rows, empty tables and
    extra columns need no special handling, and frequent hosts cause no skew.
    """
    url_col = coalesce(
        (col(url) if isinstance(url, str) else url).cast("string"), lit("")
    )
    host = translate(
        regexp_extract(url_col, _URL_PATTERN, 1), ascii_uppercase, ascii_lowercase
    )
    path = regexp_extract(url_col, _URL_PATTERN, 2)
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rules_array = array(*[struct(*map(lit, rule)) for rule in sorted_rules]).cast(
        _RULES_TYPE
    )

    def matches_rule(rule: Column) -> Column:
        in_domain = concat(lit("."), host).endswith(concat(lit("."), rule["host"]))
        return in_domain & path.startswith(rule["path"])

    best_rule = get(F.filter(rules_array, matches_rule), 0)
    blocklist_result = blocklist.search(url_col)
    blocklist_verdict = when(blocklist_result["rejected"], "block").otherwise("allow")
    return struct(
        host.alias("host"),
        path.alias("path"),
        concat(best_rule["host"], best_rule["path"]).alias("rule"),
        coalesce(best_rule["verdict"], blocklist_verdict).alias("verdict"),
        blocklist_result["terms"].alias("terms"),
    )
