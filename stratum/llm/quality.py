"""Quality rules: a table of thresholds that becomes one Spark projection over each text."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
# Frequent short words of English, German, French and Spanish prose.
STOP_WORDS = ["the", "of", "and", "to", "in", "is", "that", "for", "der", "die", "das", "und", "ein", "mit", "von",
              "le", "la", "les", "de", "des", "et", "une", "est", "el", "los", "que", "y", "en", "con", "del"]
STOP_WORD_LANGUAGES = ["en", "de", "fr", "es"]


class Rule(NamedTuple):
    """A measure, as a SQL expression, and the range in which a text passes."""

    measure: str
    low: float
    high: float


# Ratios are per word unless the name of the measure says otherwise.
RULES = {
    "words": Rule("n_words", 50, float("inf")),
    "repeated_words": Rule("n_repeat_words / n_words", 0, 0.5),
    "word_length": Rule("word_chars / n_words", 2, 15),
    "symbols": Rule("n_symbols / n_words", 0, 0.2),
    "exclamations": Rule("n_exclaim / n_words", 0, 0.3),
    "duplicate_lines": Rule("n_dup_lines / n_lines", 0, 0.5),
    "stop_words": Rule("if(stop_words_known, n_stop_words / n_words, 1)", 0.02, 1),
}


def _removed(text: Column, characters: str) -> Column:
    """How many characters of a text are among ``characters``."""
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def measures(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` in a struct ``row``, and the measures that the rules use.

    Words are runs of characters other than ASCII white space. A null text counts as empty: all
    its counts are zero. ``stop_words_known`` is false where the stop words don't cover the language:
    ``lang`` names another one, or most characters are of another script.
    """
    known = F.expr("octet_length(row.text) - length(row.text) <= word_chars / 2")
    if dict(docs.dtypes).get("lang") == "string":
        known = known & F.coalesce(F.col("row.lang").isin(STOP_WORD_LANGUAGES), F.lit(True))
    text = F.coalesce(F.col("row.text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(F.struct("*").alias("row")).select(
        "row", F.array_remove(F.split(text, SPACE), "").alias("words"), lines.alias("lines"),
        _removed(text, SYMBOLS).alias("n_symbols"), _removed(text, "!").alias("n_exclaim"),
        F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"))
    counted = split.withColumns({
        "n_words": F.size("words").cast("long"),
        "n_lines": F.size("lines").cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "n_stop_words": (F.size("words") - F.size(F.filter("words", lambda w: ~F.lower(w).isin(STOP_WORDS)))).cast("long"),
        # Each three-word window as its hash and position, sorted so that equal windows are neighbours.
        "windows": F.expr("""sort_array(transform(if(size(words) < 3, array(), sequence(0, size(words) - 3)),
                   i -> struct(xxhash64(words[i], words[i + 1], words[i + 2]) as h, i as i)))"""),
        "stop_words_known": F.coalesce(known, F.lit(True)),
    }).drop("words", "lines")
    again = counted.withColumn("again", F.expr("""sort_array(transform(
        filter(transform(windows, (w, k) -> struct(w.i as i,
                   coalesce(w.h = get(windows, k - 1).h, false) or coalesce(w.h = get(windows, k + 1).h, false) as twice)),
               w -> w.twice), w -> w.i))""")).drop("windows")
    # A repeated window adds its three words, less those that the next repeated one covers.
    return again.withColumn("n_repeat_words", F.expr("""aggregate(transform(again,
        (i, k) -> least(3, coalesce(get(again, k + 1) - i, 3))), 0L, (total, n) -> total + n)""")).drop("again")


def verdict(rules: dict[str, Rule] = RULES) -> Column:
    """True where every rule holds; a text without words fails."""
    passed = F.col("n_words") > 0
    for rule in rules.values():
        ratio = F.expr(rule.measure.replace("/ n_words", "/ nullif(n_words, 0)").replace("/ n_lines", "/ nullif(n_lines, 0)"))
        passed = passed & F.coalesce(ratio.between(rule.low, rule.high), F.lit(False))
    return passed


def judge(docs: DataFrame, rules: dict[str, Rule] = RULES) -> DataFrame:
    """One row per row of ``docs``: the struct ``row``, the measures and ``kept``."""
    return measures(docs).withColumn("kept", verdict(rules))


def keep_good(docs: DataFrame, rules: dict[str, Rule] = RULES) -> DataFrame:
    """The rows of ``docs`` that pass every rule, with their own columns."""
    # An expression that Spark takes as not deterministic keeps the filter above the projection.
    # Pushed below it, the filter would work out the measures again for every element they visit.
    here = F.monotonically_increasing_id() >= 0
    return judge(docs, rules).withColumn("kept", F.col("kept") & here).where("kept").select("row.*")
