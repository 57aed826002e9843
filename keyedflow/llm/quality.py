"""Quality rules for documents, evaluated as one Spark projection.

``RULES`` is a table of thresholds on ratios of a text: word length, symbols,
stop words and lines. It compiles into built-in column expressions, so a scan
of the documents decides every rule without a shuffle or user functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.common import SPACE_CLASS, WORD_CHAR_CLASS, let

SYMBOLS = "#*$%&|<>"
# Frequent function words of English, French, German and Spanish.
STOP_WORDS = """the of and to in is that for it as with was on be by this are or from at an a
    le la les de des du un une et est en que qui dans pour sur pas au avec ce
    der die das und ist nicht ein eine zu den von mit auf für dem im sich auch als
    el los las del y se por con para su una lo es no al""".split()


@dataclass(frozen=True)
class Rule:
    """A document passes if ``low <= ratio <= high``; ``ratio`` is a SQL expression of the measures."""

    name: str
    ratio: str
    low: float = float("-inf")
    high: float = float("inf")


RULES = (
    Rule("word_length", "word_chars / n_words", 2, 15),
    Rule("symbols_per_word", "n_symbols / n_words", high=0.1),
    Rule("shouts_per_word", "n_shouts / n_words", high=0.1),
    Rule("stop_word_share", "n_stop_words / n_words", low=0.06),
    Rule("repeated_line_share", "n_dup_lines / n_lines", high=0.5),
)


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text.

    The windows are sorted with their positions, so that equal ones are
    neighbours; the positions of those are then merged into covered words.
    """
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                          lambda i: F.concat_ws(" ", words[i], words[i + 1], words[i + 2]))

    def repeated(ordered: Column) -> Column:
        same_as = [lambda x, i, step=step: x["w"] == F.get(ordered, i + step)["w"] for step in (-1, 1)]
        return F.filter(ordered, lambda x, i: same_as[0](x, i) | same_as[1](x, i))

    def covered(windows: Column) -> Column:
        placed = F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("at")))
        places = F.sort_array(F.transform(let(F.sort_array(placed), repeated), lambda x: x["at"]))
        return F.aggregate(
            places, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
            lambda acc, at: F.struct((acc["n"] + F.least(F.lit(3), at - acc["last"])).alias("n"), at.alias("last")),
            lambda acc: acc["n"])

    return F.when(F.size(words) < 4, 0).otherwise(let(
        windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w))))


def measure_text(text: Column) -> Column:
    """A struct of counts over one text; a null text counts as empty.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_shouts`` (exclamation marks), ``n_stop_words``, ``n_lines`` (with a
    word), ``n_dup_lines`` (equal to an earlier line) and ``n_repeat_words``
    (inside three-word windows found more than once).
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, f"{SPACE_CLASS}+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHAR_CLASS))

    marks = F.regexp_replace(text, f"[^{SYMBOLS}!]+", "")

    def counts(words: Column) -> Column:
        return let(F.struct(lines.alias("lines"), marks.alias("marks")), lambda own: measures(
            words, own["lines"], F.length(own["marks"]), F.length(F.replace(own["marks"], F.lit("!"), F.lit("")))))

    def measures(words: Column, lines: Column, n_marks: Column, n_symbols: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            n_symbols.cast("long").alias("n_symbols"),
            (n_marks - n_symbols).cast("long").alias("n_shouts"),
            F.size(F.filter(words, lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _repeat_words(words).cast("long").alias("n_repeat_words"))

    return let(words, counts)


def passes(rules: Sequence[Rule] = RULES) -> Column:
    """The rule table as one condition on the measure columns; a ratio without a value passes."""
    verdict = F.lit(True)
    for rule in rules:
        ratio = F.expr(f"try_divide({rule.ratio.replace(' / ', ', ')})")
        verdict = verdict & F.coalesce(ratio.between(F.lit(rule.low), F.lit(rule.high)), F.lit(True))
    return verdict


def apply_quality_rules(docs: DataFrame, text_col: str = "text", keep: Sequence[str] = ("doc_id",),
                        rules: Sequence[Rule] = RULES, min_words: int = 50) -> DataFrame:
    """One row per document: the ``keep`` columns, every measure, ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than ``min_words`` words (so do null
    and empty texts) or with over half its words in repeated windows. ``kept``
    is true if it passes those and every rule. Repeated rows are judged alike.
    """
    measured = docs.select(*keep, measure_text(F.col(text_col)).alias("_m")).select(*keep, "_m.*")
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.withColumn("base_failed", base_failed).withColumn("kept", ~base_failed & passes(rules))
