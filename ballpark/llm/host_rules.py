"""Quality rules for documents, with a verdict on each host over all it delivered.

A document fails by itself when it is short or repeats itself. A host fails when so many
of its documents do that the rest are not worth keeping. A host's failure rate is shrunk
towards the rate usual among hosts: a beta distribution is fitted to the rates of all
hosts, and a host with few documents stays close to its mean.

Everything is a column expression or a SQL aggregate, so no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballpark.llm.common import let, stored, window_hashes, words

MIN_WORDS = 50
#: Most percent of a document's words that may lie in repeated three-word windows.
MAX_REPEATED_PERCENT = 50
#: A host is rejected when its shrunk failure rate is above this.
MAX_HOST_FAILURE_RATE = 0.75
SYMBOLS = r"[#*$%&|<>]"
A_WORD = r"[^\x20\x09-\x0D]"
#: Copies of the verdict table, so that a host with a third of all rows is joined in many tasks.
SALTS = 16


def _repeated_words(hashes: Column) -> Column:
    """How many words lie in a three-word window that occurs at least twice.

    Each window becomes one long: its hash, with its position in the lowest bits. Once
    these are sorted, equal windows are neighbours.
    """
    low_bits = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size(hashes)))) - 1

    def covered(ranked: Column, low: Column) -> Column:
        twin = lambda entry, other: F.coalesce(entry.bitwiseOR(low) == other.bitwiseOR(low), F.lit(False))
        repeated = F.filter(
            ranked, lambda entry, i: twin(entry, F.get(ranked, i + 1)) | twin(entry, F.get(ranked, i - 1))
        )
        starts = F.sort_array(F.transform(repeated, lambda entry: entry.bitwiseAND(low)))
        return let(
            starts,
            lambda at: F.aggregate(
                F.transform(at, lambda here, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - here, F.lit(3)))),
                F.lit(0).cast("long"),
                lambda total, words: total + words,
            ),
        )

    return let(
        low_bits,
        lambda low: let(
            F.sort_array(
                F.transform(
                    window_hashes(hashes, 3), lambda key, at: key.bitwiseAND(F.bitwise_not(low)).bitwiseOR(at.cast("long"))
                )
            ),
            lambda ranked: covered(ranked, low),
        ),
    )


def text_statistics(text: Column) -> Column:
    """A struct of counts over one whole text; all are 0 for a null or empty text.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, characters of
    ``SYMBOLS``; ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in three-word windows that occur at least twice.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(A_WORD))
    return let(
        words(text),
        lambda found: F.struct(
            F.size(found).cast("long").alias("n_words"),
            F.length(F.array_join(found, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines"),
            let(F.transform(found, lambda word: F.xxhash64(word)), _repeated_words).alias("n_repeat_words"),
        ),
    )


def fails_alone(stats: Column) -> Column:
    """Whether a document fails by its own counts."""
    return (stats["n_words"] < MIN_WORDS) | (
        100 * stats["n_repeat_words"] > MAX_REPEATED_PERCENT * stats["n_words"]
    )


def host_verdicts(checked: DataFrame, max_failure_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """One row per host: its documents, failures, shrunk failure rate and ``host_kept``.

    ``checked`` has ``host`` and ``base_failed``. The prior's mean and strength come from
    the mean and variance of the hosts' rates (method of moments). With fewer than two
    hosts, or equal rates, the prior is one document failing at the mean rate. A null host
    is a host of its own.
    """
    hosts = checked.groupBy("host").agg(
        F.count("*").alias("n_docs"), F.count_if("base_failed").alias("n_failed")
    )
    rate = F.col("n_failed") / F.col("n_docs")
    prior = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("variance"))
    strength = F.when(
        F.col("variance") > 0, F.greatest(F.lit(1.0), F.col("mean") * (1 - F.col("mean")) / F.col("variance") - 1)
    ).otherwise(F.lit(1.0))
    prior = prior.select("mean", strength.alias("strength")).first()
    mean, strength = (prior["mean"] or 0.0, prior["strength"]) if prior else (0.0, 1.0)
    shrunk = (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength)
    return hosts.withColumn("failure_rate", shrunk).withColumn("host_kept", shrunk <= max_failure_rate)


def judge(
    documents: DataFrame, host: str = "source", text: str = "text", carry: list[str] | None = None
) -> DataFrame:
    """Judge every document by its own text and by its host.

    Returns one row per input row: ``row`` (a struct of the ``carry`` columns, all by
    default, so that no name can clash), ``stats`` (:func:`text_statistics`),
    ``base_failed`` and ``kept``. A document is kept when it passes itself and its host
    does. An empty table gives an empty result.
    """
    stats = text_statistics(F.col(text))
    checked = documents.select(
        F.struct(*(carry or documents.columns)).alias("row"), F.col(host).alias("host"), stats.alias("stats")
    ).withColumn("base_failed", fails_alone(F.col("stats")))
    checked = stored(checked, "quality")
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    # Stored, so that Spark knows how small it is before it would shuffle whole documents.
    verdicts = stored(host_verdicts(checked).select("host", "host_kept"), "hosts")
    verdicts = verdicts.select("host", "host_kept", salts.alias("salt"))
    salted = checked.withColumn("salt", F.pmod(F.xxhash64("row"), F.lit(SALTS)).cast("int"))
    same = salted["host"].eqNullSafe(verdicts["host"]) & (salted["salt"] == verdicts["salt"])
    return salted.join(verdicts, same).select(
        "row", "stats", "base_failed", (~F.col("base_failed") & F.col("host_kept")).alias("kept")
    )
