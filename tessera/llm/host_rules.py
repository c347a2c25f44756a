"""Quality rules judged host by host.

Every document is measured and held against simple rules.  The failures are
summed by host, each host's failure rate is drawn towards the rate of all hosts
by a beta prior that is itself estimated from the hosts, and a host where a rule
fails too often takes its documents with it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage

MAX_HOST_RATE = 0.5  # a host is rejected where more than this share of its documents fails one rule
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\x0b\x0c\r"

# A document fails a rule where its condition holds.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars < 3 * n_words or word_chars > 10 * n_words",
}
SALTS = 16  # a host with very many documents is joined in this many parts
BASE_RULES = ["few_words", "repeated_words"]  # a document that fails one of these goes, whatever its host


def measure(text: str | None) -> tuple[int, ...]:
    """The MEASURES of a whole text; null counts as empty.

    Words end at ASCII white space.  A line repeats where it holds a word and
    equals an earlier line; a word repeats where it stands in a window of three
    words that the text has more than once.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    blanks = len(data) - len(data.translate(None, WHITE_SPACE))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    repeated = 0
    if len(times) < len(windows):
        again = np.fromiter((times[w] > 1 for w in windows), dtype=np.int8, count=len(windows))
        repeated = int(np.count_nonzero(np.convolve(again, np.ones(3, dtype=np.int8))))
    return len(words), len(text or "") - blanks, symbols, len(lines), len(lines) - len(set(lines)), repeated


def measures(text: Column) -> Column:
    """Struct of the MEASURES of a column of whole texts."""

    @F.arrow_udf(", ".join(f"{m} long" for m in MEASURES))
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = np.array([measure(t.as_py()) for t in texts], dtype=np.int64).reshape(-1, len(MEASURES))
            yield pa.StructArray.from_arrays([pa.array(c) for c in found.T], names=MEASURES)

    return run(text)


def shrunken_rates(counts: DataFrame, by: str = "rule") -> DataFrame:
    """``counts`` (``by``, n, failed, one row per host and rule) with ``rate``, the failure rate under an empirical beta prior.

    For each rule the prior has the mean rate of all documents, and as many
    pseudo-documents as the spread between hosts allows: few, but at least one,
    where hosts truly differ, very many where chance explains the differences.
    """
    share = F.col("failed") / F.col("n")
    total = counts.groupBy(by).agg(F.sum("n").alias("all_n"), (F.sum("failed") / F.sum("n")).alias("mean"), F.sum(F.col("n") * F.col("n")).alias("n2"), F.count(F.lit(1)).alias("hosts"), F.sum(F.col("n") * share * share).alias("p2"))
    within = F.col("mean") * (1 - F.col("mean"))
    spread = F.col("p2") - F.col("all_n") * F.col("mean") * F.col("mean")
    room = within * (F.col("all_n") - F.col("n2") / F.col("all_n") - F.col("hosts") + 1)
    alike = F.when(room > 0, (spread - within * (F.col("hosts") - 1)) / room)  # correlation of two documents of one host
    alike = F.greatest(F.lit(1e-9), F.least(F.lit(0.5), F.coalesce(alike, F.lit(0.0))))
    prior = total.select(by, "mean", (1 / alike - 1).alias("strength"))
    rate = (F.col("failed") + F.col("mean") * F.col("strength")) / (F.col("n") + F.col("strength"))
    return counts.join(prior, by).withColumn("rate", rate).drop("mean", "strength")


def host_verdicts(measured: DataFrame, host: str = "host") -> DataFrame:
    """(host, n, rates, worst_rate): failure rates by rule of every host in ``measured``, a table with host and the MEASURES."""
    fails = [F.sum(F.expr(rule).cast("long")).alias(name) for name, rule in RULES.items()]
    hosts = measured.filter(F.col(host).isNotNull()).groupBy(F.col(host).alias("host")).agg(F.count(F.lit(1)).alias("n"), *fails)
    by_rule = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.col(name).alias("failed")) for name in RULES]))
    long = hosts.select("host", "n", by_rule.alias("r")).select("host", "n", "r.rule", "r.failed")
    rates = F.map_from_entries(F.collect_list(F.struct("rule", "rate")))  # one entry per rule
    return shrunken_rates(long).groupBy("host").agg(F.first("n").alias("n"), rates.alias("rates"), F.max("rate").alias("worst_rate"))


def judge_documents(docs: DataFrame, host: str | Column = "source", max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """(doc_id, measures, base_failed, host_rate, kept) for every document.

    A document is kept if it passes the base rules and its host fails no rule
    in more than ``max_rate`` of its documents.  host_rate is the host's worst
    rate; a document without a host has none and is judged alone.  Null texts
    have no words, so they fail.  Repeated rows each count and each return.
    """
    rows = docs.select("doc_id", (F.col(host) if isinstance(host, str) else host).alias("host"), measures(F.col("text")).alias("m"))
    measured = cut_lineage(rows.select("doc_id", "host", "m.*"))
    parts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_part")
    hosts = host_verdicts(measured).select("host", F.col("worst_rate").alias("host_rate"), parts)
    spread = measured.withColumn("_part", F.pmod(F.xxhash64("doc_id", "n_words"), F.lit(SALTS)).cast("int"))
    failed = F.expr(" or ".join(f"({RULES[r]})" for r in BASE_RULES))
    kept = ~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= max_rate)
    return spread.join(hosts, ["host", "_part"], "left").withColumn("base_failed", failed).withColumn("kept", kept).select("doc_id", *MEASURES, "base_failed", "host_rate", "kept")
