"""Allowing and blocking pages by URL patterns.

Each pattern is filed under the rarest literal token it must contain.  A URL looks
up its own tokens and runs only the regular expressions filed under them, so the
work per URL does not grow with the number of rules.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: The rules are configuration: every task holds all of them.
MOST_RULES = 1_000_000

_TOKEN = re.compile(r"[0-9a-z]+")


def _lower(text: str) -> str:
    """A-Z in lower case; other characters stay, so that none turns into a letter of a token."""
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text)


class Rule(NamedTuple):
    """A pattern and its verdict.

    `host/path` (anchored) fits the host and its subdomains where the path begins as
    given.  Any other pattern fits anywhere in host, path and query, at token
    boundaries; `*` stands for any characters.
    """

    pattern: str
    verdict: str
    anchored: bool = False

    def rank(self) -> tuple[bool, int]:
        """Of several fitting rules the one of highest rank decides."""
        return False, len(self.pattern)

    def expression(self) -> re.Pattern[str]:
        if self.anchored:
            return re.compile(r"(?:[^/?#]*\.)?" + re.escape(self.pattern), re.DOTALL)
        body = ".*".join(map(re.escape, self.pattern.split("*")))
        begin = "" if self.pattern.startswith("*") else r"(?:.*[^0-9A-Za-z])?"
        return re.compile((begin or ".*") + body + ("" if self.pattern.endswith("*") else r"(?![0-9A-Za-z])"), re.DOTALL)

    def literals(self) -> list[str]:
        """Tokens that every fitting URL contains as whole tokens."""
        text = _lower(self.pattern)
        whole = lambda m: text[m.start() - 1 : m.start()] != "*" and text[m.end() : m.end() + 1] != "*"
        found = [m for m in _TOKEN.finditer(text) if whole(m)]
        if self.anchored and found and found[-1].end() == len(text):
            found.pop()  # a path may go on after the pattern
        return [m.group() for m in found]


class ListRule(NamedTuple):
    """A rule in the syntax of public blocking lists, without regard to the case of A-Z.

    It fits anywhere in the address (host, path and query).  `*` stands for any characters
    and `^` for the end or a character other than letters, digits and `_-.%`.  `||` at the
    beginning binds it to the start of the host or of one of its parent domains, `|` to the
    start or end of the address.  Allowing rules come before all blocking ones.
    """

    pattern: str
    verdict: str

    def rank(self) -> tuple[bool, int]:
        return self.verdict == "allow", len(self.pattern)

    def _parts(self) -> tuple[str, str, str]:
        """What the rule is bound to at its beginning, its body, and at its end."""
        begin = re.match(r"\|{0,2}", self.pattern).group()
        body = self.pattern[len(begin) :]
        end = "|" if body.endswith("|") else ""
        return begin, body.removesuffix("|"), end

    def expression(self) -> re.Pattern[str]:
        begin, body, end = self._parts()
        before = {"": ".*", "|": "", "||": r"(?:[^/?#]*\.)?"}[begin]
        special = {"*": ".*", "^": r"(?:[^0-9A-Za-z_.%\-]|\Z)"}
        return re.compile(before + "".join(special.get(c) or re.escape(c) for c in body) + (r"\Z" if end else ""), re.DOTALL | re.IGNORECASE | re.ASCII)

    def literals(self) -> list[str]:
        """Tokens that every fitting address contains as whole tokens: those with a certain border on both sides."""
        begin, body, end = self._parts()
        text = ("/" if begin else "*") + _lower(body) + ("/" if end else "*")
        return [m.group() for m in _TOKEN.finditer(text) if "*" not in (text[m.start() - 1], text[m.end()])]


def parse_filter_list(lines: Iterable[str]) -> list[ListRule]:
    """The rules of a public blocking list that judge a page by its address alone.

    `@@` marks allowing rules.  Comments, rules for elements inside pages (`##` and the like),
    rules with options (`$`), which depend on the embedding page, and regular expressions
    between slashes are left out.  A scheme after `|` is not compared.
    """
    rules = []
    for line in map(str.strip, lines):
        if not line or line[0] in "![" or "$" in line or re.search(r"#[@?$%]*#", line):
            continue
        pattern = re.sub(r"^\|https?://", "|", line.removeprefix("@@"))
        if pattern.strip("|*") and not re.fullmatch("/.+/", pattern):
            rules.append(ListRule(pattern, "allow" if line.startswith("@@") else "block"))
    return rules


def split_url(url: str | None) -> tuple[str, str, str]:
    """(host in lower case, path, the rest); all empty for null or where `://` is missing."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", "", ""
    host = re.match(r"[^/?#]*", rest).group()
    path = re.match(r"[^?#]*", rest[len(host) :]).group()
    return _lower(host), path, rest[len(host) + len(path) :]


class RuleIndex:
    """Rules by their rarest literal token."""

    def __init__(self, rules: Iterable[Rule | ListRule], uses: dict[str, int]) -> None:
        self.by_token: dict[str, list[tuple[tuple[bool, int], str, Rule | ListRule, re.Pattern[str]]]] = {}
        for rule in rules:
            token = min(rule.literals(), key=lambda t: (uses.get(t, 0), t), default="")
            self.by_token.setdefault(token, []).append((rule.rank(), rule.pattern, rule, rule.expression()))

    def best(self, address: str) -> Rule | ListRule | None:
        """The fitting rule of highest rank, the longest; of equally long ones the first by code point."""
        found: tuple[tuple[bool, int], str, Rule | ListRule] | None = None
        for token in {"", *_TOKEN.findall(_lower(address))}:
            for rank, pattern, rule, expression in self.by_token.get(token, ()):
                better = found is None or rank > found[0] or rank == found[0] and pattern < found[1]
                if better and expression.match(address):
                    found = rank, pattern, rule
        return found[2] if found else None


def _token_uses(urls: DataFrame, tokens: set[str]) -> dict[str, int]:
    """In how many URLs each of the rules' tokens occurs."""
    wanted = F.broadcast(urls.sparkSession.createDataFrame([(t,) for t in sorted(tokens)], "token string"))
    found = urls.select(F.explode(F.array_distinct(F.split(F.lower("url"), "[^0-9a-z]+"))).alias("token"))
    return {r["token"]: r["count"] for r in found.join(wanted, "token").groupBy("token").count().collect()}


def judge_urls(pages: DataFrame, rules: list[Rule], patterns: list[Rule | ListRule] = (), default: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict, pattern) for every row of `pages` (page_id, url).

    `rules` come first: rule is the pattern of the longest that fits, or null, and its
    verdict holds.  Where none fits, the longest fitting one of `patterns` decides and
    is named in pattern (allowing rules of filter lists come first), else the verdict is
    `default`.  An empty table gives an empty result.  Null URLs and those without
    `://` have an empty host and path and fit no rule.  Repeated rows are judged each;
    columns other than page_id and url are ignored.
    """
    rules, patterns = list(rules), list(patterns)
    if len(rules) + len(patterns) > MOST_RULES:
        raise ValueError(f"over {MOST_RULES} rules: give them in parts")
    urls = pages.select("page_id", "url")
    tokens = {t for r in rules + patterns for t in r.literals()}
    uses = _token_uses(urls, tokens) if tokens else {}

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = RuleIndex(rules, uses), RuleIndex(patterns, uses)
        for batch in batches:
            rows = []
            for url in batch.column("url").to_pylist():
                host, path, rest = split_url(url)
                rule = first.best(host + path) if host or path else None
                other = second.best(host + path + rest) if rule is None and (host or path) else None
                rows.append((host, path, rule and rule.pattern, (rule or other or Rule("", default)).verdict, other and other.pattern))
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), *(pa.array(c, pa.string()) for c in columns)], ["page_id", "host", "path", "rule", "verdict", "pattern"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return urls.mapInArrow(judge, f"page_id {kind}, host string, path string, rule string, verdict string, pattern string")
