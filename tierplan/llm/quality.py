"""Document quality rules with a ledger of failures.

Every rule is evaluated once per document. The ledger keeps the measurements and one bit for
each failed rule, so policies are chosen, changed and compared afterwards without reading a
text again: a policy is a mask over the bits. Everything is DataFrame expressions, and a
document is measured within its own row, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierplan.llm.common import WORD_PATTERN

WINDOW = 5
SYMBOLS = r"[#*$%&|<>]"

_SPACE = r"[\x20\x09-\x0D]+"

#: Rules in the order of their bits; a document fails where the condition holds.
RULES = {
    "few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
}

#: Published policies: the rules that count in each version.
POLICIES = {
    1: ("few_words", "repeated_passages"),
    2: ("few_words", "repeated_passages", "word_length", "symbols", "repeated_lines"),
}


def rule_bit(name: str) -> int:
    return 1 << list(RULES).index(name)


def policy_mask(version: int) -> int:
    """The bits of the rules that a policy applies."""
    return sum(rule_bit(name) for name in POLICIES[version])


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _repeat_words(words: Column) -> Column:
    """Words that lie in a WINDOW-word window found more than once, the first one included."""

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda value, i: F.struct(value.alias("value"), i.alias("i"))))
        repeated = _let(
            placed,
            lambda all_: F.transform(
                all_,
                lambda one, k: F.when(
                    (F.get(all_, k - 1)["value"] == one["value"]) | (F.get(all_, k + 1)["value"] == one["value"]),
                    one["i"],
                ),
            ),
        )
        starts = F.sort_array(F.array_compact(repeated))
        return _let(
            starts,
            lambda at: F.aggregate(
                F.transform(at, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - i, F.lit(WINDOW)))),
                F.lit(0),
                lambda total, n: total + n,
            ),
        )

    def windows(values: Column) -> Column:
        last = F.size(values) - WINDOW
        return F.transform(
            F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(values, i + k) for k in range(WINDOW)])
        )

    def count(all_: Column) -> Column:
        # Most documents repeat nothing, which a set of the windows tells without sorting them.
        return F.when(F.size(F.array_distinct(all_)) == F.size(all_), F.lit(0)).otherwise(covered(all_))

    hashed = F.transform(words, lambda word: F.xxhash64(word))
    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(_let(hashed, lambda values: _let(windows(values), count)))


def measure(documents: DataFrame) -> DataFrame:
    """The ledger: ``doc_id``, the measurements of each whole text, and ``failures``.

    A null text has no words. Repeated rows each have a row; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, _SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    by_word = _let(
        words,
        lambda all_: F.struct(
            F.size(all_).cast("long").alias("n_words"),
            F.length(F.array_join(all_, "")).cast("long").alias("word_chars"),
            _repeat_words(all_).cast("long").alias("n_repeat_words"),
        ),
    )
    by_line = _let(
        lines,
        lambda all_: F.struct(
            F.size(all_).cast("long").alias("n_lines"),
            (F.size(all_) - F.size(F.array_distinct(all_))).cast("long").alias("n_dup_lines"),
        ),
    )
    measured = documents.select(
        "doc_id",
        by_word.alias("_words"),
        by_line.alias("_lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
    ).select("doc_id", "_words.*", "_lines.*", "n_symbols")
    failures = F.lit(0).cast("long")
    for name, condition in RULES.items():
        failures = failures.bitwiseOR(F.when(F.expr(condition), F.lit(rule_bit(name))).otherwise(F.lit(0)).cast("long"))
    return measured.withColumn("failures", failures)


def apply_policy(ledger: DataFrame, version: int, column: str = "kept") -> DataFrame:
    """Add whether a document passes every rule of a policy."""
    return ledger.withColumn(column, F.col("failures").bitwiseAND(F.lit(policy_mask(version))) == 0)


def ablations(ledger: DataFrame, version: int) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that nothing else removes.

    Documents are first counted by their failure bits, at most two to the number of rules.
    """
    mask = policy_mask(version)
    by_bits = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(rule_bit(r)).cast("long").alias("bit")) for r in POLICIES[version]])
    return (
        by_bits.select("bits", "n", F.explode(rules).alias("r"))
        .groupBy("r.rule")
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("failed_alone"),
        )
    )
