"""URL filter: every glob rule is tried on every URL at once by a bit-parallel automaton.

The states of all patterns are bits of a few 64-bit words.  One step for each byte of
the URLs moves every pattern of every URL: a Shift-And update, with wildcards as
states that may stay.  The cost does not depend on how many rules match.

In a pattern ``?`` is any byte but ``/``, ``*`` any run of such bytes, ``**`` any
run of bytes, and the rest is literal.  A pattern must match a whole canonical URL: the
lower-case host followed by the path, without scheme, query or fragment.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorsync.llm.common import ship_package


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, for paths that begin with the rule's path."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path

    @property
    def globs(self) -> list[str]:
        return [f"{self.text}**", f"*.{self.text}**"]


#: Hosts and paths that rarely hold prose: gambling, adult, spam and drug sites, ad servers,
#: carts, logins and downloads.
UNWANTED = (
    "*adult*/**",
    "*casino*/**",
    "*-bets.*/**",
    "*poker*/**",
    "*porn*/**",
    "*spam*/**",
    "*-pills.*/**",
    "ads-*/**",
    "*.ads-*/**",
    "**/cart/**",
    "**/login**",
    "**/wp-admin/**",
    "**.exe",
    "**.zip",
)


class Globs:
    """An automaton over all ``patterns``."""

    def __init__(self, patterns: Sequence[str]):
        tokens = [re.findall(rb"\*+|[^*]", p.encode(), re.S) for p in patterns]
        bits = sum(1 + sum(not t.startswith(b"*") for t in ts) for ts in tokens)
        enter = np.zeros((256, bits), bool)  # the byte leads from the state before into this one
        stay = np.zeros((256, bits), bool)  # the byte leaves this state as it is
        slash = ord("/")
        starts, finals, state = [], [], -1
        for ts in tokens:
            state += 1
            starts.append(state)
            for token in ts:
                if token.startswith(b"*"):
                    within = stay[slash, state] or len(token) > 1
                    stay[:, state] = True
                    stay[slash, state] = within
                else:
                    state += 1
                    enter[slice(None) if token == b"?" else ord(token), state] = True
                    if token == b"?":
                        enter[slash, state] = False
            finals.append(state)
        first = np.zeros((1, bits), bool)
        first[0, starts] = True
        self.enter, self.stay, self.first = _words(enter), _words(stay), _words(first)[0]
        self.finals = np.array(finals, np.int64)

    def match(self, urls: Sequence[bytes]) -> np.ndarray:
        """Which patterns match which URLs: a boolean array of (URLs, patterns)."""
        lengths = np.array([len(u) for u in urls], np.int64)
        order = np.argsort(-lengths, kind="stable")
        data = np.frombuffer(b"".join(urls), np.uint8)
        at = (np.cumsum(lengths) - lengths)[order]
        open_at = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
        states = np.tile(self.first, (len(urls), 1))
        for i, n in enumerate(open_at):  # the n longest URLs have a byte at i
            now, byte = states[:n], data[at[:n] + i]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            states[:n] = (moved & self.enter[byte]) | (now & self.stay[byte])
        word, bit = self.finals // 64, (self.finals % 64).astype(np.uint64)
        found = np.empty((len(urls), len(self.finals)), bool)
        found[order] = (states[:, word] >> bit & np.uint64(1)).astype(bool)
        return found


def _words(bits: np.ndarray) -> np.ndarray:
    """Pack the columns into 64-bit words, the first column in the lowest bit."""
    wide = np.zeros((len(bits), -(-bits.shape[1] // 64) * 64), bool)
    wide[:, : bits.shape[1]] = bits
    return np.packbits(wide, axis=1, bitorder="little").view("<u8")


def judge(
    pages: DataFrame,
    rules: Sequence[Rule],
    unwanted: Sequence[str] = UNWANTED,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """One row per page: id, ``host``, ``path``, the ``rule`` that decides and the ``verdict``.

    The longest fitting rule wins, the first of equally long ones.  Where none
    fits, ``rule`` is null and the verdict is ``block`` for a URL that matches an
    ``unwanted`` pattern, else ``allow``; for these patterns, a host without a path may
    also end in ``/``.  A null URL, or one without ``://``, has
    an empty host and path.
    """
    ship_package(pages.sparkSession)
    ranked = sorted(rules, key=lambda r: -len(r.text))
    automaton = Globs([g for r in ranked for g in r.globs] + list(unwanted))
    texts = np.array([r.text for r in ranked] + [None], object)
    verdicts = np.array([r.verdict for r in ranked], object)

    @F.pandas_udf("rule string, verdict string")
    def decide(urls: pd.Series) -> pd.DataFrame:
        found = automaton.match([u.encode() for u in urls])
        bare = [i for i, u in enumerate(urls) if u and "/" not in u]
        if bare:
            roots = automaton.match([f"{urls.iloc[i]}/".encode() for i in bare])
            found[bare, 2 * len(ranked) :] |= roots[:, 2 * len(ranked) :]
        by_rule = found[:, : 2 * len(ranked)].reshape(len(urls), len(ranked), 2).any(2)
        blocked = found[:, 2 * len(ranked) :].any(1)
        first = np.where(by_rule.any(1), by_rule.argmax(1) if len(ranked) else 0, len(ranked))
        own = np.where(blocked, "block", "allow").astype(object)
        given = np.append(verdicts, None)[first]
        return pd.DataFrame({"rule": texts[first], "verdict": np.where(first < len(ranked), given, own)})

    parts = pages.select(F.col(id_col), _after_scheme(url_col).alias("_rest")).select(
        id_col,
        F.translate(
            F.regexp_extract("_rest", r"^[^/?#]*", 0),
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
            "abcdefghijklmnopqrstuvwxyz",
        ).alias("host"),
        F.regexp_extract("_rest", r"^[^/?#]*([^?#]*)", 1).alias("path"),
    )
    judged = parts.withColumn("_found", decide(F.concat("host", "path")))
    return judged.select(id_col, "host", "path", "_found.rule", "_found.verdict")


def _after_scheme(url_col: str) -> Column:
    """What follows the first ``://``; empty if there is none."""
    at = F.instr(F.col(url_col), "://")
    return F.coalesce(
        F.when(at > 0, F.substring(F.col(url_col), at + 3, F.length(url_col))), F.lit("")
    )
