"""Quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import WORD, let, text_or_empty, words

SYMBOLS = "#*$%&|<>"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it was for on are as with be by this at from or an "
    "der die und das von mit den ist nicht ein eine zu sich auf für im dem des auch "
    "le la les de et un une du est en que qui dans pour sur par au aux pas "
    "el los las y se por con para una del su no es lo como"
).split()


@dataclass(frozen=True)
class Rule:
    """A document passes if ``low <= measure <= high``; a bound that is None does not hold it."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


# Few words and repetition reject a document by themselves; the others look at its form.
BASE_RULES = (
    Rule("enough_words", "n_words", low=50),
    Rule("repeated_phrases", "repeat_word_percent", high=50),
)
FORM_RULES = (
    Rule("word_length", "mean_word_chars", low=2, high=15),
    Rule("symbols", "symbols_per_word", high=0.2),
    Rule("stop_words", "stop_word_share", low=0.02),
    Rule("repeated_lines", "dup_line_share", high=0.5),
)


def _repeated_words(w: Column, window: int = 3) -> Column:
    """How many words lie in a three-word window that occurs at least twice in the text."""
    hashes = F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - (window - 1), F.lit(0))),
        lambda first, i: F.xxhash64(first, *(F.get(w, i + k) for k in range(1, window))),
    )

    def covered(ranked: Column) -> Column:
        # Sorted by hash, equal windows are neighbours.
        repeated = F.filter(
            ranked,
            lambda x, i: F.coalesce(x["h"] == F.get(ranked, i - 1)["h"], F.lit(False))
            | F.coalesce(x["h"] == F.get(ranked, i + 1)["h"], F.lit(False)),
        )
        places = F.flatten(F.transform(repeated, lambda x: F.array(*(x["i"] + k for k in range(window)))))
        return F.size(F.array_distinct(places))

    def count(h: Column) -> Column:
        numbered = F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(let(F.sort_array(numbered), covered))

    return let(hashes, count)


def measures(text: Column) -> Column:
    """A struct of the counts and ratios that the rules refer to; a null text counts as empty."""
    text = text_or_empty(text)

    def counts(w: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct"))).alias("lines"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))).alias("n_stop_words"),
        )

    def ratios(c: Column) -> Column:
        n = F.greatest(c["n_words"], F.lit(1))
        dup_lines = (c["lines"]["all"] - c["lines"]["distinct"]).cast("long")
        return F.struct(
            *(c[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_repeat_words")),
            dup_lines.alias("n_dup_lines"),
            (100 * c["n_repeat_words"] / n).alias("repeat_word_percent"),
            (c["word_chars"] / n).alias("mean_word_chars"),
            (c["n_symbols"] / n).alias("symbols_per_word"),
            (c["n_stop_words"] / n).alias("stop_word_share"),
            (dup_lines / F.greatest(c["lines"]["all"], F.lit(1))).alias("dup_line_share"),
        )

    return let(let(words(text), counts), ratios)


def failed_rules(measured: Column, rules: Sequence[Rule]) -> Column:
    """The names of the rules that a struct of measures breaks, in the order of the table."""

    def broken(rule: Rule) -> Column:
        value, out = measured[rule.measure], F.lit(False)
        if rule.low is not None:
            out = out | (value < rule.low)
        if rule.high is not None:
            out = out | (value > rule.high)
        return F.when(out, rule.name)

    return F.array_compact(F.array(*(broken(rule) for rule in rules)))


def judge(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    base_rules: Sequence[Rule] = BASE_RULES,
    form_rules: Sequence[Rule] = FORM_RULES,
) -> DataFrame:
    """One row per input row: the measures, the rules it breaks and whether it is kept.

    A null text counts as empty and so fails for want of words.  Repeated rows
    each get their row, ids may be null, and other columns are not looked at,
    whatever their names.
    """
    row = docs.select(docs[id_col].alias("id"), measures(docs[text_col]).alias("m"))
    m = row["m"]
    return row.select(
        row["id"].alias(id_col),
        "m.*",
        (F.size(failed_rules(m, base_rules)) > 0).alias("base_failed"),
        failed_rules(m, [*base_rules, *form_rules]).alias("failed_rules"),
    ).withColumn("kept", F.size("failed_rules") == 0)


def keep_good(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = (*BASE_RULES, *FORM_RULES)) -> DataFrame:
    """The rows whose text breaks no rule, with all their columns."""
    return docs.filter(F.size(let(measures(docs[text_col]), lambda m: failed_rules(m, rules))) == 0)
