"""Quality rules whose cutoffs keep the share of wrongly rejected good texts below a limit.

Every text is measured (symbols, exclamation marks, capitals, repeated lines,
repeated phrases), and a rule rejects it when a measure exceeds a cutoff. The
cutoffs come from labelled texts, separately for each stratum, such as a
language:

1. Of n good texts, count how many a cutoff would reject. If their true share
   were above the limit, so few would be seen only with a small, exactly known
   binomial probability. The strictest cutoff that keeps this probability below
   the allowed error is used.
2. The limit of a stratum is divided among its rules, and the allowed error
   among all rules of all strata, so that both hold for all rules together.
3. A rule that finds hardly any of the labelled bad texts is left out, and so is
   one with too few good texts to prove anything.

With probability 1 - `max_error` no stratum loses more than `max_rejected` of
its good texts. All work is done by built-in functions.

Words are runs of characters other than blank and U+0009 to U+000D. A null text
has no words. Texts of a null stratum form a stratum of their own; those of a
stratum without labels are judged by the fixed limits alone.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starkiln.operators.lookup import lookup_join

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

MAX_REJECTED = 0.05
MAX_ERROR = 0.1
MIN_CAUGHT = 0.05
PARTS = 1000

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks", "n_capitals"]


# Each rule limits the quotient of two measures.
RULES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "marks_per_word": ("n_marks", "n_words"),
    "capitals_share": ("n_capitals", "word_chars"),
    "repeated_lines_share": ("n_dup_lines", "n_lines"),
    "repeated_words_share": ("n_repeat_words", "n_words"),
}


def _value(rule: str) -> Column:
    count, total = RULES[rule]
    return F.col(count) / F.greatest(F.col(total), F.lit(1))


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, f"[{characters}]+", ""))


def measure_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` with the text column replaced by its MEASURES (all long).

    n_repeat_words counts words that lie in a window of five words found twice
    or more in the text; n_dup_lines counts lines with a word that equal an
    earlier line. Columns of `docs` with the name of a measure are replaced.
    """
    kept = [c for c in docs.columns if c != text_col and c not in MEASURES]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.select(
        "row",
        "text",
        F.array_remove(F.split("text", f"[{BLANKS}]+"), "").alias("spelled"),
        F.filter(F.split("text", "\n", -1), lambda line: F.btrim(line, F.lit(BLANKS)) != "").alias("lines"),
    )
    rows = rows.withColumn("words", F.transform("spelled", lambda w: F.xxhash64(w)))
    starts = F.when(F.size("words") >= WINDOW, F.sequence(F.lit(0), F.size("words") - WINDOW)).otherwise(F.array().cast("array<int>"))
    rows = rows.withColumn("windows", F.transform(starts, lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)])))
    # Most texts repeat no window; only the others are sorted.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    numbered = F.when(repeats, F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i")))))
    rows = rows.withColumn("sorted", numbered)

    def repeated(x: Column, k: Column) -> Column:
        same = F.coalesce(F.get("sorted", k - 1)["w"] == x["w"], F.lit(False)) | F.coalesce(F.get("sorted", k + 1)["w"] == x["w"], F.lit(False))
        return F.when(same, x["i"])

    rows = rows.withColumn("found", F.sort_array(F.filter(F.transform("sorted", repeated), lambda i: i.isNotNull())))
    covered = F.aggregate(
        "found",
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda acc, i: F.struct((acc["words"] + i + WINDOW - F.greatest(acc["end"], i)).alias("words"), (i + WINDOW).alias("end")),
        lambda acc: acc["words"],
    )
    values = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("spelled", "")),
        "n_symbols": _count_of(F.col("text"), SYMBOLS),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
        "n_lines": F.size("lines"),
        "n_marks": _count_of(F.col("text"), "!?"),
        "n_capitals": _count_of(F.col("text"), "A-Z"),
    }
    return rows.select(*[F.col(f"row.`{c}`").alias(c) for c in kept], *[values[m].cast("bigint").alias(m) for m in MEASURES])


def fixed_limits_failed() -> Column:
    """Whether a measured text has too few words or repeats too many of them."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def allowed_rejections(n: Column, rate: float, error: Column) -> Column:
    """The largest k for which k or fewer successes in n trials of chance `rate` have a probability of at most `error`.

    -1 if there is none. Probabilities are summed from 0 upwards, each term from
    the one before; terms too small for a double count 0.
    """
    start = F.struct(
        (n * log(1 - rate)).cast("double").alias("term"), F.lit(0.0).alias("sum"), F.lit(-1).cast("bigint").alias("k")
    )

    def add(acc: Column, i: Column) -> Column:
        total = acc["sum"] + F.exp(acc["term"])
        following = acc["term"] + F.log(F.greatest(n - i, F.lit(0.5)) / (i + 1)) + log(rate / (1 - rate))
        return F.struct(following.alias("term"), total.alias("sum"), F.when(total <= error, i).otherwise(acc["k"]).cast("bigint").alias("k"))

    return F.aggregate(F.sequence(F.lit(0).cast("bigint"), F.ceil(n * rate)), start, add, lambda acc: acc["k"])


def fit_cutoffs(
    labelled: DataFrame,
    stratum_col: str = "lang",
    good_col: str = "good",
    max_rejected: float = MAX_REJECTED,
    max_error: float = MAX_ERROR,
    min_caught: float = MIN_CAUGHT,
) -> DataFrame:
    """(stratum, cutoffs): for each stratum a map from rule to the largest value that passes.

    `labelled` holds measured texts with a boolean `good_col`; rows where it is
    null are ignored. All others count. Texts are counted by value, and the values
    are cut into parts, of which only the one that holds the cutoff is sorted.
    """
    rows = labelled.filter(F.col(good_col).isNotNull() & ~fixed_limits_failed())
    values = F.inline(F.array(*[F.struct(F.lit(rule).alias("rule"), _value(rule).alias("value")) for rule in RULES]))
    counted = rows.select(F.col(stratum_col).alias("stratum"), F.col(good_col).alias("is_good"), values).groupBy("stratum", "rule", "value")
    counted = counted.agg(F.count_if("is_good").alias("good"), F.count_if(~F.col("is_good")).alias("bad"))
    counted = counted.withColumn("part", F.floor(F.col("value") * PARTS)).checkpoint(eager=True)
    # A few rows per stratum and rule from here on, but for the counted values.
    strata = counted.filter(F.col("rule") == next(iter(RULES))).groupBy("stratum").agg(F.sum("good").alias("n")).checkpoint(eager=True)
    error = max_error / max(len(RULES) * strata.count(), 1)
    strata = strata.select("stratum", allowed_rejections(F.col("n"), max_rejected / len(RULES), F.lit(error)).alias("allowed"))

    def same(*columns: str) -> Column:
        return F.expr(" AND ".join(f"{c} <=> _{c}" for c in columns))

    def above(order: str, *within: str) -> Column:
        """The good texts with a greater value."""
        greater = Window.partitionBy("stratum", "rule", *within).orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("good").over(greater), F.lit(0))

    good = counted.filter("good > 0")
    parts = good.groupBy("stratum", "rule", "part").agg(F.sum("good").alias("good")).withColumn("above", above("part"))
    parts = lookup_join(parts, strata.withColumnRenamed("stratum", "_stratum"), same("stratum")).filter("above <= allowed")
    lowest = parts.groupBy(F.col("stratum").alias("_stratum"), F.col("rule").alias("_rule")).agg(
        F.min("part").alias("_part"), F.min_by("above", "part").alias("before"), F.first("allowed").alias("allowed")
    )
    inside = lookup_join(good, lowest.checkpoint(eager=True), same("stratum", "rule", "part")).withColumn("above", F.col("before") + above("value", "part"))
    cutoffs = inside.filter("above <= allowed").groupBy(F.col("stratum").alias("_stratum"), F.col("rule").alias("_rule")).agg(F.min("value").alias("cutoff"))
    bad = lookup_join(counted, cutoffs.checkpoint(eager=True), same("stratum", "rule"), "left").groupBy("stratum", "rule").agg(
        F.first("cutoff").alias("cutoff"), F.sum("bad").alias("bad"), F.sum(F.when(F.col("value") > F.col("cutoff"), F.col("bad")).otherwise(0)).alias("caught")
    )
    useful = F.when(F.col("caught") >= min_caught * F.greatest("bad", F.lit(1)), F.col("cutoff"))
    found = bad.groupBy("stratum").agg(*[F.max(F.when(F.col("rule") == rule, useful)).alias(rule) for rule in RULES])
    return found.select("stratum", F.struct(*RULES).alias("cutoffs"))


def apply_rules(measured: DataFrame, cutoffs: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """`measured` with `base_failed`, `failed_rules` (names of the rules it breaks) and `kept`."""
    judged = lookup_join(measured, cutoffs, F.col(stratum_col).eqNullSafe(F.col("stratum")), how="left")
    broken = F.array_compact(F.array(*[F.when(_value(rule) > F.col(f"cutoffs.{rule}"), F.lit(rule)) for rule in RULES]))
    judged = judged.select(*measured.columns, fixed_limits_failed().alias("base_failed"), broken.alias("failed_rules"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
