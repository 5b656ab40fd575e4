"""Tell a document's language by the rank order of its most frequent character n-grams.

A language's profile is the list of n-grams that its labelled texts use most, in order. A
document gets such a list too. Its distance to a language is the sum, over its n-grams,
of how far each is out of place in the language's list; one that is missing there counts
as out of place by the length of the list. The language with the smallest distance wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Length of a profile.
PROFILE_SIZE = 300
UNKNOWN = "und"
#: Entries of texts' counts that a task holds before it adds them up and passes them on.
MOST_NGRAMS = 1_000_000
#: Stands before and after every word.
_MARK = ord("_")
#: An n-gram of up to three characters is one number, with this many bits for each.
_BITS = 21

#: A language's n-grams in ascending order, and the rank of each.
Profile = tuple[np.ndarray, np.ndarray]


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of one to three characters of a text's words, and their counts.

    Words are runs of letters, in lower case, with a mark at both ends.
    """
    codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    kept = letter.copy()
    kept[:-1] |= letter[1:]
    kept[1:] |= letter[:-1]
    letter = letter[kept]
    one = np.where(letter, codes[kept], _MARK).astype(np.int64)
    two = one[:-1] | one[1:] << _BITS
    three = two[:-1] | one[2:] << 2 * _BITS
    inside = letter[:-1] | letter[1:]
    return np.unique(np.concatenate([one[letter], two[inside], three[letter[1:-1]]]), return_counts=True)


def ranked_ngrams(text: str | None, size: int = PROFILE_SIZE) -> np.ndarray:
    """The ``size`` most frequent n-grams of a text, ties in ascending order."""
    ngrams, counts = ngram_counts(text)
    return ngrams[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> dict[str, Profile]:
    """Each language's n-grams with their ranks, from all rows of ``text`` and ``lang``.

    Rows with a null in either column teach nothing. Ties in a profile are ordered by n-gram.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

        def flush() -> Iterator[pd.DataFrame]:
            for lang, parts in held.items():
                ngrams, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
                counts = np.bincount(at, np.concatenate([p[1] for p in parts]), len(ngrams))
                yield pd.DataFrame({"lang": lang, "ngram": ngrams, "n": counts.astype(np.int64)})
            held.clear()

        entries = 0
        for frame in frames:
            for text, lang in zip(frame["text"], frame["lang"]):
                held.setdefault(lang, []).append(ngram_counts(text))
                entries += len(held[lang][-1][0])
                if entries > MOST_NGRAMS:
                    yield from flush()
                    entries = 0
        yield from flush()

    texts = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    counts = texts.mapInPandas(count, "lang string, ngram long, n long").groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "ngram")
    top = counts.withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < size)
    ranks: dict[str, list[tuple[int, int]]] = {}
    for row in top.select("lang", "ngram", "rank").collect():  # at most ``size`` rows per language
        ranks.setdefault(row["lang"], []).append((row["ngram"], row["rank"]))
    return {lang: tuple(np.array(sorted(own), np.int64).T) for lang, own in sorted(ranks.items())}


def closest(text: str | None, profiles: dict[str, Profile], size: int = PROFILE_SIZE) -> tuple[str, float]:
    """The language nearest to a text, and how near: 1 for the same list, 0 for none in common.

    A text without letters, or without any profile to compare with, is :data:`UNKNOWN`
    with 0. Ties go to the language first in the alphabet.
    """
    ranked = ranked_ngrams(text, size)
    if not len(ranked) or not profiles:
        return UNKNOWN, 0.0
    places, distances = np.arange(len(ranked)), {}
    for lang, (ngrams, ranks) in profiles.items():
        at = np.minimum(np.searchsorted(ngrams, ranked), len(ngrams) - 1)
        distances[lang] = int(np.where(ngrams[at] == ranked, np.abs(ranks[at] - places), size).sum())
    lang = min(sorted(distances), key=distances.get)
    return lang, 1.0 - distances[lang] / (size * len(ranked))


def predict_languages(documents: DataFrame, profiles: dict[str, Profile], text: str = "text") -> DataFrame:
    """``documents`` as ``row`` (a struct of its columns but the text), ``lang_pred`` and ``score``.

    The result depends on the whole text and on nothing else.
    """

    def predict(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in series:
            yield pd.DataFrame([closest(t, profiles) for t in texts], columns=["lang_pred", "score"])

    predicted = F.pandas_udf(predict, "lang_pred string, score double")(F.col(text))
    rest = [c for c in documents.columns if c != text]
    return documents.select(F.struct(*rest).alias("row"), predicted.alias("found")).select("row", "found.*")
