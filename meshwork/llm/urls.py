"""URL filter: listed hosts and paths first, then a weighted vocabulary.

A page is judged by its URL alone.  The longest listed rule that fits decides.  Where
none fits, an Aho-Corasick automaton finds the vocabulary's terms in one pass over the
lower-cased URL, in their plural and other regular forms too.  A term counts only when no
letter or digit touches it on either side, and only once per URL, whatever its forms.  A
strict term carries enough weight to block by itself; soft terms block only when several different
ones add up to the limit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from meshwork.llm.text import LOWER

#: Terms that block a URL on their own.
STRICT_TERMS = tuple("""
    porn porno pornography pornstar xxx hentai milf blowjob handjob gangbang bukkake creampie cumshot dildo
    camgirl sexcam sextape upskirt bdsm nsfw
    viagra cialis levitra kamagra
    warez keygen
    spam malware phishing
    sportsbook freebet onlinecasino tragamonedas
""".split())
#: Terms that are harmless alone and telling together.
SOFT_TERMS = tuple("""
    adult bet casino lottery poker sex
    amateur boob busty dating erotic erotik escort fetish hardcore hookup horny hot kinky lingerie masturbate naked
    naughty nude orgasm orgy playboy pussy sexy slut stripper striptease swinger teen topless uncensored webcam whore
    baccarat bingo blackjack bonus bookie bookmaker gamble jackpot lotto payout roulette slot wager win apuesta wetten
    pharma pill steroid tramadol weightloss xanax
    crack hack leaked pirate serial torrent
    backlink cheap click clickbait counterfeit farm free giveaway gratis guaranteed kostenlos loan payday prize replica
    scam
""".split())
LIMIT = 2
VOCABULARY = dict.fromkeys(SOFT_TERMS, 1) | dict.fromkeys(STRICT_TERMS, LIMIT)


def forms(term: str) -> set[str]:
    """A term with its regular English endings: bet, bets, betted, betting."""
    stem, last = term, term[-1:]
    if last == "y" and term[-2:-1] not in tuple("aeiou"):
        return {term, f"{term[:-1]}ies", f"{term[:-1]}ied", f"{term}ing"}
    if last == "e":
        stem = term[:-1]
    elif len(term) > 2 and last not in "aeiouwxy" and term[-2] in "aeiou" and term[-3] not in "aeiou":
        stem = term + last
    plural = f"{term}es" if term.endswith(("s", "x", "z", "ch", "sh")) else f"{term}s"
    return {term, plural, f"{stem}ed", f"{stem}ing", f"{term}ed", f"{term}ing"}


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    head, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    for mark in "?#":
        rest = rest.partition(mark)[0]
    host, slash, path = rest.partition("/")
    return host.encode().translate(LOWER).decode(), slash + path


class UrlJudge:
    """Rules by host and the vocabulary's automaton, built once per task."""

    def __init__(self, rules: Iterable[Rule], vocabulary: Mapping[str, int], limit: int):
        self.limit = limit
        self.by_host: dict[str, list[Rule]] = {}
        for rule in rules:
            self.by_host.setdefault(rule.host, []).append(rule)
        self.automaton = ahocorasick.Automaton()
        for term, weight in vocabulary.items():
            if term:
                term = term.lower()
                # A listed term keeps its own weight where it is also a form of another.
                for form in forms(term) - (vocabulary.keys() - {term}):
                    self.automaton.add_word(form, (len(form), term, weight))
        if len(self.automaton):
            self.automaton.make_automaton()

    def rule(self, host: str, path: str) -> Rule | None:
        """The longest rule (host and path together, then host) for this host or a parent of it."""
        best, parent = None, host
        while parent:
            for rule in self.by_host.get(parent, ()):
                if path.startswith(rule.path):
                    key = (len(rule.host) + len(rule.path), len(rule.host))
                    if best is None or key > best[0]:
                        best = (key, rule)
            parent = parent.partition(".")[2]
        return best and best[1]

    def weight(self, url: str | None) -> int:
        """Summed weight of the different terms that stand free in the URL."""
        if not url or not len(self.automaton):
            return 0
        text, found = url.lower(), {}
        for end, (size, term, weight) in self.automaton.iter(text):
            start = end - size + 1
            if (start == 0 or not text[start - 1].isalnum()) and (end + 1 == len(text) or not text[end + 1].isalnum()):
                found[term] = weight
        return sum(found.values())


def judge_urls(pages: DataFrame, rules: Iterable[Rule], vocabulary: Mapping[str, int] = VOCABULARY,
               limit: int = LIMIT) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict, weight``.

    ``verdict`` is the fitting rule's, else ``block`` where the vocabulary's weight reaches
    ``limit``, else ``allow``.  A null or odd URL has empty host and path and fits no rule.
    Repeated rows are judged each; other columns of ``pages`` are not read.
    """
    rules, vocabulary = list(rules), dict(vocabulary)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = UrlJudge(rules, vocabulary, limit)
        for batch in batches:
            out = []
            for url in batch.column("url").to_pylist():
                host, path = split_url(url)
                rule, weight = judge.rule(host, path), judge.weight(url)
                verdict = rule.verdict if rule else "block" if weight >= limit else "allow"
                out.append((host, path, rule and rule.host + rule.path, verdict, weight))
            columns = list(zip(*out)) or [()] * 5
            kinds = [pa.string()] * 4 + [pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["page_id", "host", "path", "rule", "verdict", "weight"],
            )

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url").mapInArrow(
        judge, f"page_id {kind}, host string, path string, rule string, verdict string, weight bigint"
    )
