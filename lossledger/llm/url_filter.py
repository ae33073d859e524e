"""URL judgement: host and path rules first, then a classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host and
path. It is fitted on a small labelled URL table, so fitting runs on one
machine; judging runs in Arrow batches over any number of URLs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Example URLs for a first classifier; all are invented, on reserved domains.
#: Replace or extend them with judged URLs of your own crawl.
BLOCKED_EXAMPLES = (
    "http://casino-royal.example.com/slots/1", "https://www.online-casino.example.net/en/2",
    "http://m.casino-jackpot.example.org/de/77", "https://best-casino-games.example.com/fr/12.html",
    "http://win-big-casino.example.net/es/5", "https://poker-win.example.org/en/40",
    "http://cheap-pills.example.org/buy/3", "https://pills-online.example.com/en/150",
    "http://blog.cheap-meds.example.net/de/61", "https://discount-pills-shop.example.org/fr/9",
    "http://www.cheap-watches.example.com/es/320", "https://cheap-replica-bags.example.net/en/8",
    "http://adult-video.example.com/en/10", "https://m.adult-chat.example.net/fr/222",
    "http://www.adult-dating.example.org/de/31", "https://xxx-adult.example.com/es/14",
    "http://adult-x-cams.example.org/en/505", "https://free-xxx-movies.example.net/en/6",
    "http://free-bets.example.org/en/81", "https://www.sports-bets.example.com/de/19",
    "http://bets-today.example.net/es/7.html", "https://free-spins-bets.example.org/fr/440",
    "http://free-money-now.example.com/en/33", "https://m.free-gift-cards.example.net/en/65",
    "http://spam-links.example.org/en/90", "https://link-farm.example.com/de/27",
    "http://www.spam-farm-seo.example.net/fr/58", "https://blog.content-farm.example.org/es/611",
    "http://seo-spam.example.com/en/4", "https://payday-loans-fast.example.net/en/70",
    "http://ads-server.example.com/en/3", "https://click-track.example.net/de/18", "http://ads-banner.example.org/fr/230",
    "https://www.track-ads.example.com/es/41",
)
ALLOWED_EXAMPLES = (
    "https://www.example.org/en/12", "http://news.example.com/en/480.html", "https://blog.gardening.example.net/en/7",
    "http://m.weather.example.org/de/91", "https://library.example.net/fr/16", "http://www.university.example.org/es/3",
    "https://museum.example.com/de/205", "http://blog.travel-notes.example.org/en/66", "https://history.example.net/en/18",
    "http://m.recipes.example.com/fr/320", "https://www.science-daily.example.org/en/5", "http://cityhall.example.net/de/44",
    "https://astronomy.example.org/es/150", "http://blog.theatre.example.com/en/73", "https://www.railways.example.net/en/9",
    "http://m.birdwatching.example.org/fr/28", "https://open-source.example.com/en/610", "http://www.health-service.example.org/de/2",
    "https://mathematics.example.net/en/35", "http://blog.thenorth.example.org/en/402", "https://m.orchestra.example.com/es/57",
    "http://www.cathedral.example.net/fr/81", "https://therivers.example.org/en/13.html", "http://mountaineering.example.com/de/99",
    "https://blog.photography.example.net/es/240", "http://www.thistown.example.org/en/6", "https://m.education.example.com/en/37",
    "http://athletics.example.net/fr/500", "https://www.another-station.example.org/de/21", "http://anthology.example.com/en/85",
    "https://thetimes.example.net/en/303", "http://m.nation.example.org/en/11", "https://www.lighthouse.example.com/fr/64",
    "http://blog.restoration.example.net/de/702", "https://heritage.example.org/es/8", "http://www.tiles.example.net/en/51",
    "https://oceans.example.org/fr/27?page=2", "http://thread.example.com/en/190", "https://m.thanks.example.org/de/410",
    "http://www.bleach-and-tint.example.net/en/29",
)


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host with all its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def with_host_and_path(urls: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host`` and ``path``; both are empty when the URL is NULL or has no ``://``."""
    rest = F.when(F.instr(url_col, "://") > 0, F.expr(f"substring(`{url_col}`, instr(`{url_col}`, '://') + 3)"))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return urls.withColumns({"host": F.coalesce(lower, F.lit("")), "path": F.coalesce(path, F.lit(""))})


def matching_rule(rules: Iterable[Rule]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct of name and verdict, or NULL."""
    fits = [F.when(((F.col("host") == r.host) | F.col("host").endswith(f".{r.host}")) & F.col("path").startswith(r.path),
                   F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict")))
            for r in sorted(rules, key=lambda r: -len(r.name))]
    return F.coalesce(*fits, F.lit(None).cast("struct<name:string,verdict:string>"))


class UrlClassifier:
    """Logistic regression on hashed character n-grams; ``score`` above 0 speaks for blocking."""

    def __init__(self, bits: int = 16, sizes: Sequence[int] = (3, 4, 5)):
        self.bits, self.sizes = bits, tuple(sizes)
        self.weights, self.bias = np.zeros(1 << bits), 0.0

    def features(self, part: str, text: str) -> np.ndarray:
        """Distinct hashed n-grams of a host or path, which are told apart by ``part``."""
        text = f"^{text}$"
        grams = {zlib.crc32(f"{part}{text[i:i + n]}".encode()) for n in self.sizes for i in range(len(text) - n + 1)}
        return np.fromiter(grams, np.int64, len(grams)) & ((1 << self.bits) - 1)

    def fit(self, urls: Sequence[tuple[str, str, bool]], rounds: int = 300, rate: float = 0.5,
            decay: float = 1e-3) -> UrlClassifier:
        """Fit to (host, path, blocked) rows by gradient descent on the mean log loss."""
        seen = [np.concatenate([self.features("h", h), self.features("p", p)]) for h, p, _ in urls]
        blocked = np.array([b for *_, b in urls], float)
        at, row = np.concatenate(seen), np.repeat(np.arange(len(seen)), [len(x) for x in seen])
        for _ in range(rounds):
            margin = np.bincount(row, self.weights[at], len(seen)) + self.bias
            error = 1 / (1 + np.exp(-margin)) - blocked
            self.weights -= rate * (np.bincount(at, error[row], 1 << self.bits) / len(seen) + decay * self.weights)
            self.bias -= rate * error.mean()
        return self

    def score(self, hosts: pd.Series, paths: pd.Series) -> pd.Series:
        of_host = lru_cache(maxsize=100_000)(lambda h: float(self.weights[self.features("h", h)].sum()))
        return pd.Series([of_host(h) + float(self.weights[self.features("p", p)].sum()) + self.bias
                          for h, p in zip(hosts, paths)], dtype=float)


def fit_url_classifier(labelled: DataFrame, url_col: str = "url", blocked_col: str = "blocked",
                       most: int = 10_000) -> UrlClassifier:
    """Fit a classifier on a labelled table of at most ``most`` rows; a larger one is refused."""
    rows = (with_host_and_path(labelled.select(F.col(url_col), F.col(blocked_col)), url_col)
            .where(F.col(blocked_col).isNotNull()).select("host", "path", blocked_col).limit(most + 1).collect())
    if len(rows) > most:
        raise ValueError(f"the labelled table has over {most} rows; raise `most` or label fewer URLs")
    return UrlClassifier().fit(sorted((r[0], r[1], bool(r[2])) for r in rows))


def judge_urls(pages: DataFrame, rules: Iterable[Rule], classifier: UrlClassifier, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """``id_col, host, path, rule, verdict, block_score`` for every row of ``pages``.

    The longest fitting rule decides; without one the classifier blocks URLs
    it scores above 0. ``block_score`` is NULL where a rule decided. A NULL URL
    has an empty host and path and is judged like any other. Repeated rows
    are each judged, and other columns are not read.
    """

    @F.pandas_udf("double")
    def block_score(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        return classifier.score(hosts, paths)

    named = (with_host_and_path(pages.select(F.col(id_col), F.col(url_col).alias("_url")), "_url")
             .withColumn("_rule", matching_rule(rules)))
    scored = named.withColumn("_score", block_score("host", "path"))
    return scored.select(
        id_col, "host", "path", F.col("_rule.name").alias("rule"),
        F.coalesce("_rule.verdict", F.when(F.col("_score") > 0, "block").otherwise("allow")).alias("verdict"),
        F.when(F.col("_rule").isNull(), F.col("_score")).alias("block_score"))
