"""Quality rules: a table of thresholds over text ratios, evaluated as one Spark projection.

``text_statistics`` measures a text with built-in functions only; ``verdict``
compiles a threshold table into one boolean column. No user function runs, no
row leaves its task, and nothing is shuffled.

Defined results: a null or blank text has zero words and fails the minimum
length; repeated rows are judged alike; extra columns pass through, and output
columns replace input columns of the same name.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import WHITE, let, read, white_space_words

WINDOW = 5

#: Very common words of English, German, French and Spanish.
STOP_WORDS = ["the", "of", "and", "to", "in", "is", "that", "for", "it", "was", "with", "a", "on",
              "der", "die", "und", "das", "den", "von", "zu", "mit", "sich", "ein", "nicht",
              "de", "la", "le", "et", "les", "des", "en", "un", "une", "du", "est", "que",
              "el", "y", "los", "las", "por", "con", "para", "se", "del", "su"]


class Rule(NamedTuple):
    """A text passes while ``numerator / denominator`` lies between the two bounds."""

    name: str
    numerator: str
    denominator: str | None
    at_least: float | None = None
    at_most: float | None = None
    from_words: int = 0  # shorter texts pass


#: What a text must satisfy before the finer rules are asked.
BASE_RULES = [
    Rule("too_short", "n_words", None, at_least=10),
    Rule("repeated_word_share", "n_repeat_words", "n_words", at_most=0.2),
]

RULES = [
    *BASE_RULES,
    Rule("mean_word_length", "word_chars", "n_words", at_least=2, at_most=20),
    Rule("symbol_share", "n_symbols", "n_words", at_most=0.1),
    Rule("duplicate_line_share", "n_dup_lines", "n_lines", at_most=0.5),
    Rule("stop_word_share", "n_stop_words", "n_words", at_least=0.02, from_words=100),
]

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_stop_words"]


def _repeated_words(windows: Column) -> Column:
    """Words that lie in a window whose hash occurs twice or more.

    Equal hashes become neighbours by sorting (hash, position) pairs. Of the
    positions found, each covers the words up to the next one, at most WINDOW.
    """
    def repeated(pairs):
        same = lambda i, j: F.coalesce(F.get(pairs, i)["h"] == F.get(pairs, j)["h"], F.lit(False))
        hits = F.filter(F.transform(pairs, lambda p, i: F.when(same(i, i - 1) | same(i, i + 1), p["p"])),
                        lambda p: p.isNotNull())
        return F.array_sort(hits)

    def covered(starts):
        steps = F.transform(starts, lambda p, i: F.least(F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW)),
                                                         F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda a, x: a + x)

    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("p"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
        let(let(pairs, repeated), covered))


def text_statistics(text: Column) -> Column:
    """A struct with the fields of ``STATISTICS`` (long) for one text.

    Words, lines and windows are bound by ``let``: the optimiser may push the
    expression into a filter, and still computes each of them once per text.
    """
    whole = F.coalesce(text, F.lit(""))
    symbols = F.length(F.regexp_replace(whole, "[^#*$%&|<>]+", ""))

    def windows(words):
        one = lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)])
        return F.when(F.size(words) >= WINDOW, F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW), one)) \
            .otherwise(F.array().cast("array<bigint>"))

    def measured(words, lines):
        values = [F.size(words), F.length(F.array_join(words, "")), symbols,
                  F.size(lines) - F.size(F.array_distinct(lines)), let(windows(words), _repeated_words),
                  F.size(lines), F.size(F.filter(words, lambda w: w.isin(STOP_WORDS)))]
        return F.struct(*[v.cast("long").alias(n) for v, n in zip(values, STATISTICS)])

    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(f"[^{WHITE}]"))
    return let(white_space_words(text), lambda words: let(lines, lambda kept: measured(words, kept)))


def broken(rule: Rule, stats: Column) -> Column:
    """Whether a text breaks the rule; bounds are compared by multiplication, so zero words divide nothing."""
    top, base = stats[rule.numerator].cast("double"), stats[rule.denominator] if rule.denominator else F.lit(1)
    out = F.lit(False)
    if rule.at_least is not None:
        out = out | (top * 100 < base * (rule.at_least * 100))
    if rule.at_most is not None:
        out = out | (top * 100 > base * (rule.at_most * 100))
    return out & (stats["n_words"] >= rule.from_words) if rule.from_words else out


def broken_rules(stats: Column, rules: list[Rule] = RULES) -> Column:
    """The threshold table as one column: the names of the rules that a text breaks."""
    return F.filter(F.array(*[F.when(broken(r, stats), F.lit(r.name)) for r in rules]), lambda x: x.isNotNull())


def keep_good(docs: DataFrame, text_col: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """The rows whose text breaks no rule, unchanged."""
    return docs.filter(F.size(let(text_statistics(F.col(text_col)), lambda s: broken_rules(s, rules))) == 0)


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    docs = read(spark, tables_dir, "documents").select("doc_id", text_statistics(F.col("text")).alias("s"))
    found = docs.select("doc_id", "s", broken_rules(F.col("s")).alias("broken_rules"))
    base = F.arrays_overlap("broken_rules", F.array(*[F.lit(r.name) for r in BASE_RULES]))
    return found.select("doc_id", *[f"s.{c}" for c in STATISTICS[:5]], base.alias("base_failed"),
                        (F.size("broken_rules") == 0).alias("kept"), "broken_rules", "s.n_lines", "s.n_stop_words")
