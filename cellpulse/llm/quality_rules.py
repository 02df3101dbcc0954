"""Rule-based text quality: a threshold table compiled into one projection.

Every rule bounds one measure of a text: its length, its symbols, its stop
words or its repeated lines. The table becomes plain column expressions, so
texts are judged where they are read: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.llm.tables import documents

SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"
SYMBOLS = "#*$%&|<>"

#: The most frequent function words of English, German, French and Spanish,
#: also as they begin a sentence.
STOP_WORDS = sorted(
    form
    for word in {
        *"a an and are as at be by for from in is it of on that the this to was with".split(),
        *"auf das dem den der des die ein eine für im in ist mit nicht sich und von zu".split(),
        *"au dans de des du en est et la le les par pas pour que qui sur un une".split(),
        *"con de del el en la las los no para por que se su un una y".split(),
    }
    for form in (word, word.capitalize())
)

#: Measure, least and greatest value with which a text passes (None: no bound).
THRESHOLDS = [
    ("n_words", 50, None),
    ("repeat_word_ratio", None, 0.5),
    ("mean_word_chars", 2.0, 15.0),
    ("symbol_ratio", None, 0.1),
    ("stop_word_ratio", 0.03, None),
    ("dup_line_ratio", None, 0.5),
]
#: Rules that every caller applies; the others are the method's own.
BASE = ("n_words", "repeat_word_ratio")


def _window_hashes(words: Column) -> Column:
    """A hash for every three neighbouring words, in text order."""
    starts = F.when(F.size(words) > 2, F.sequence(F.lit(0), F.size(words) - 3))
    return F.transform(starts, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))


def _repeated_window_words(hashes: Column) -> Column:
    """Words in three-word windows that occur twice or more in the text.

    Many texts repeat no window, which a set of the hashes tells. For the others
    the hashes are sorted with their places, and equal neighbours repeat.
    """
    ordered = F.sort_array(F.transform(hashes, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))

    def repeated_places(pairs: Column) -> Column:
        hash_at = lambda k: F.get(pairs, k)["h"]
        same = F.filter(pairs, lambda pair, k: hash_at(k - 1).eqNullSafe(pair["h"]) | hash_at(k + 1).eqNullSafe(pair["h"]))
        return F.sort_array(F.transform(same, lambda pair: pair["at"]))

    # Each window adds the words that the one before it does not cover.
    covered = lambda places: F.aggregate(
        places,
        F.struct(F.lit(0).alias("total"), F.lit(0).alias("end")),
        lambda seen, at: F.struct(
            (seen["total"] + at + 3 - F.greatest(at, seen["end"])).alias("total"), (at + 3).alias("end")
        ),
        lambda seen: seen["total"],
    )
    # transform over one element evaluates the sorted pairs once.
    once = F.get(F.transform(F.array(ordered), lambda pairs: covered(repeated_places(pairs))), F.lit(0))
    return F.when(hashes.isNull() | (F.size(F.array_distinct(hashes)) == F.size(hashes)), 0).otherwise(once)


#: Columns that the rules are made of.
COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_stop_words",
)


def with_measures(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules use to ``docs`` (column ``text``).

    A null or empty text has no words, so all its counts are 0. Columns of the
    same names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counted = docs.withColumns({"_words": F.array_remove(F.split(text, f"[{SPACE}]+"), ""), "_lines": lines})
    counted = counted.withColumn("_windows", _window_hashes(F.col("_words")))
    words = F.col("_words")
    counts = {
        "n_words": F.size(words),
        "word_chars": F.char_length(F.array_join(words, "")),
        "n_symbols": F.char_length(text) - F.char_length(F.regexp_replace(text, f"[{SYMBOLS}]", "")),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": _repeated_window_words(F.col("_windows")),
        "n_stop_words": F.size(F.filter(words, lambda word: word.isin(STOP_WORDS))),
    }
    counts = F.struct(*[count.cast("bigint").alias(name) for name, count in counts.items()])
    # Exploding one element keeps a later filter from computing the counts again
    # for each place in which it uses them.
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in COUNTS]
    return counted.select(*rest, F.explode(F.array(counts)).alias("_counts")).select(*rest, "_counts.*")


#: Measures as expressions over the counts.
MEASURES = {
    "n_words": F.col,
    "repeat_word_ratio": lambda _: F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)),
    "mean_word_chars": lambda _: F.col("word_chars") / F.greatest("n_words", F.lit(1)),
    "symbol_ratio": lambda _: F.col("n_symbols") / F.greatest("n_words", F.lit(1)),
    "stop_word_ratio": lambda _: F.col("n_stop_words") / F.greatest("n_words", F.lit(1)),
    "dup_line_ratio": lambda _: F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
}


def compile_rules(thresholds: list[tuple[str, float | None, float | None]]) -> Column:
    """The names of the rules that a text breaks, as one expression."""
    broken = []
    for name, least, most in thresholds:
        value = MEASURES[name](name)
        out = F.lit(False)
        if least is not None:
            out = out | (value < F.lit(least))
        if most is not None:
            out = out | (value > F.lit(most))
        broken.append(F.when(out, F.lit(name)))
    return F.array_compact(F.array(*broken))


def judge(docs: DataFrame, thresholds: list[tuple[str, float | None, float | None]] | None = None) -> DataFrame:
    """Add the counts, ``broken_rules`` and ``kept`` to every row of ``docs``.

    Empty and null texts break the length rule. Repeated rows are judged alike.
    """
    measured = with_measures(docs).withColumn("broken_rules", compile_rules(thresholds or THRESHOLDS))
    return measured.withColumn("kept", F.size("broken_rules") == 0)


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts and the verdict of every document."""
    judged = judge(documents(spark, data_dir).select("doc_id", "text"))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("broken_rules", F.array(*map(F.lit, BASE))).alias("base_failed"),
        "kept",
        "broken_rules",
    )
