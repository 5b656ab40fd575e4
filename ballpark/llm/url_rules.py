"""Allow or block web addresses by a list of hosts and path prefixes.

The list is kept as a sorted array of 64-bit xxhash keys with the rules' full strings
beside it. Every executor gets the files once and maps them into memory, so all its
workers share one copy and a list may be larger than a worker. A column of addresses is
looked up with one binary search per possible host and prefix, for all rows at once, and
a key that is found counts only if the stored string is the same.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballpark.llm.common import lower_ascii
from ballpark.sources.paths import new_output_dir

ALLOW, BLOCK = "allow", "block"
#: Rules per file; a longer list is split into several.
RULES_PER_FILE = 5_000_000


@dataclass(frozen=True)
class RuleFiles:
    """Names of the files executors have, and the path lengths that occur in the rules."""

    names: tuple[str, ...]
    path_lengths: tuple[int, ...]


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end; A to Z in lower case."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _files(rules: list[tuple[str, bool]]) -> dict[str, bytes]:
    """Sorted keys, verdicts, and strings with their ends, for rules given as (string, blocked)."""
    encoded = [(xxhash.xxh64_intdigest(rule.encode()), rule.encode(), blocked) for rule, blocked in rules]
    encoded.sort()
    return {
        "keys": np.array([key for key, _, _ in encoded], np.uint64).tobytes(),
        "blocked": np.array([blocked for _, _, blocked in encoded], np.uint8).tobytes(),
        "ends": np.cumsum([0, *(len(rule) for _, rule, _ in encoded)]).astype(np.int64).tobytes(),
        "strings": b"".join(rule for _, rule, _ in encoded),
    }


def publish_rules(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> RuleFiles:
    """Give every executor the files for ``rules``: (verdict, host, path prefix).

    The path prefix begins with ``/``. Of two rules for the same host and prefix the last
    one counts. An empty list allows everything.
    """
    last = {f"{host}{path}": (verdict == BLOCK, len(path)) for verdict, host, path in rules}
    strings = [(rule, blocked) for rule, (blocked, _) in last.items()]
    folder, names = new_output_dir(spark, "url-rules"), []
    for start in range(0, len(strings), RULES_PER_FILE):
        name = f"rules-{uuid.uuid4().hex}"
        for part, data in _files(strings[start : start + RULES_PER_FILE]).items():
            _write(spark, f"{folder}/{name}.{part}", data)
            spark.sparkContext.addFile(f"{folder}/{name}.{part}")
        names.append(name)
    return RuleFiles(tuple(names), tuple(sorted({length for _, length in last.values()}, reverse=True)))


def _write(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a file to any file system that Spark reaches."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    try:
        for start in range(0, len(data), 1 << 24):
            stream.write(bytearray(data[start : start + (1 << 24)]))
    finally:
        stream.close()


class RuleList:
    """One rule file, mapped into memory."""

    def __init__(self, name: str):
        folder = Path(SparkFiles.getRootDirectory())
        read = lambda part, kind: np.memmap(folder / f"{name}.{part}", kind, "r")
        self.keys, self.blocked = read("keys", np.uint64), read("blocked", np.uint8)
        self.ends, self.strings = read("ends", np.int64), read("strings", np.uint8)

    def find(self, candidates: list[str]) -> np.ndarray:
        """The place of every candidate in the list, or -1."""
        encoded = [candidate.encode("utf-8", "surrogatepass") for candidate in candidates]
        wanted = np.array([xxhash.xxh64_intdigest(c) for c in encoded], np.uint64)
        at = np.searchsorted(self.keys, wanted)
        found = np.full(len(wanted), -1, np.int64)
        hits = np.flatnonzero(self.keys[np.minimum(at, len(self.keys) - 1)] == wanted)
        for i in hits:
            place = at[i]
            while place < len(self.keys) and self.keys[place] == wanted[i]:  # keys of other strings may be equal
                if self.strings[self.ends[place] : self.ends[place + 1]].tobytes() == encoded[i]:
                    found[i] = place
                place += 1
        return found


def _suffixes(host: str) -> list[str]:
    """A host and all domains above it."""
    labels = host.split(".")
    return [".".join(labels[i:]) for i in range(len(labels))]


def judge_urls(urls: DataFrame, rules: RuleFiles, url: str = "url") -> DataFrame:
    """Each row of ``urls`` as ``row`` (a struct), its ``host`` and ``path``, and the verdict.

    A rule fits its host and all hosts below it when the path starts with the rule's. The
    longest rule that fits decides, the one with the longer host if two are equally long;
    ``rule`` names it. Where none fits, ``rule`` is null and the address is allowed. A
    null address, or one without ``://``, has an empty host and path.
    """

    def judge(frames: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        lists = [RuleList(name) for name in rules.names]
        for hosts, paths in frames:
            candidates, rows, ranks = [], [], []
            for i, (host, path) in enumerate(zip(hosts, paths)):
                for suffix in _suffixes(host) if host else ():
                    for length in rules.path_lengths:
                        if length <= len(path):
                            candidates.append(suffix + path[:length])
                            rows.append(i)
                            ranks.append((len(candidates[-1]), len(suffix)))
            best: dict[int, tuple] = {}
            for known in lists:
                places = known.find(candidates)
                for i in np.flatnonzero(places >= 0):
                    verdict = BLOCK if known.blocked[places[i]] else ALLOW
                    best[rows[i]] = max(best.get(rows[i], ((0, 0),)), (ranks[i], candidates[i], verdict))
            found = [best.get(i, (None, None, ALLOW))[1:] for i in range(len(hosts))]
            yield pd.DataFrame(found, columns=["rule", "verdict"])

    parts = urls.select(
        F.struct(*urls.columns).alias("row"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path")
    )
    found = F.pandas_udf(judge, "rule string, verdict string")("host", "path")
    return parts.select("row", "host", "path", found.alias("found")).select("row", "host", "path", "found.*")
