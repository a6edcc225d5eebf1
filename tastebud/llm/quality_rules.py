"""Quality rules: counts of a text, and how far it lies from its language.

Every text gets two histograms: its characters by class, and its words by the
commonest words of the supported languages (with one bin for all others). A
language's reference is the median histogram of its documents. A text is rejected
when a histogram's Jensen-Shannon distance from the reference is too large, but
only when the text is long enough for that histogram to mean something.

Everything is built-in expressions: no Python runs on the executors. Texts are
never shuffled, and measured once: each document's measures, a few dozen numbers,
are written out, and references and verdicts are made from those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastebud.llm.tables import read_table, stored

# Languages that get a reference of their own; all others share the pooled one.
LANGUAGES = ("en", "de", "fr", "es")
# The commonest words of these languages.
COMMON_WORDS = (
    "the", "of", "and", "a", "to", "in",
    "der", "die", "und", "das", "den", "von",
    "de", "la", "le", "et", "les", "des",
    "que", "el", "en", "y", "los", "las",
)
# Characters by class; what none of them matches, spaces aside, is a symbol.
CHARACTER_CLASSES = (r"\p{Ll}", r"\p{Lu}", r"\p{Nd}", r".,;:'\"()\-")

# A text this far from its language's reference is rejected. Documents labelled good lie
# within 0.33 of the reference of words, half of those labelled bad beyond 0.27.
MAX_CLASS_DISTANCE = 0.2
MAX_WORD_DISTANCE = 0.35
# Histograms of shorter texts are too noisy to judge.
MIN_CHARACTERS = 100
MIN_WORDS = 80

_POOLED = "*"


def _with_histograms(docs: DataFrame) -> DataFrame:
    """``docs`` with ``__words``, their characters ``__chars``, those that are not
    lower-case letters ``__rare``, and two histograms: ``__classes``, shares of
    characters by class, and ``__common``, shares of words by common word."""
    # One step per column: a step's value is computed once, however often it is used.
    chars, words, rare, found = (F.col(f"__{c}") for c in ("chars", "words", "rare", "found"))
    # Most characters are lower-case letters; the other classes are counted among the rest.
    classes = [F.length(chars) - F.length(rare),
               *(F.length(F.regexp_replace(rare, f"[^{c}]+", "")) for c in CHARACTER_CLASSES[1:])]
    counts = [F.size(found) - F.size(F.array_remove(found, w)) for w in COMMON_WORDS]
    text = F.coalesce("text", F.lit(""))
    return (docs
            .withColumn("__words", F.array_remove(F.split(text, r"[ \t-\r]+"), ""))
            .withColumns({"__chars": F.array_join(words, ""),
                          "__found": F.filter(F.transform(words, F.lower),
                                              lambda w: w.isin(*COMMON_WORDS))})
            .withColumn("__rare", F.regexp_replace(chars, f"[a-z{CHARACTER_CLASSES[0]}]+", ""))
            .withColumns({"__classes": F.array(*classes), "__common": F.array(*counts)})
            .withColumns({"__classes": _shares("__classes", F.length(chars)),
                          "__common": _shares("__common", F.size(words))})
            .drop("__found"))


def _shares(counts: str, total: Column) -> Column:
    """``counts`` as shares of ``total``, and the share of what they leave."""
    rest = total - F.aggregate(counts, F.lit(0), lambda s, n: s + n)
    return F.transform(F.concat(counts, F.array(rest)), lambda n: n / F.greatest(total, F.lit(1)))


def language_references(docs: DataFrame) -> dict[str, tuple[list[float], list[float]]]:
    """Median histograms per language over all ``docs``, and over all under ``"*"``.

    Medians ignore a minority of odd texts. They are taken over shares in steps
    of a thousandth, so an aggregate holds at most 1,001 values and the result
    does not depend on partitioning. At most one row per supported language
    reaches the caller, whatever the size of ``docs``. Texts too short to be
    judged do not count.
    """
    return _references(stored(_with_histograms(docs.select("lang", "text")).select(
        "lang", F.size("__words").alias("__n_words"), "__classes", "__common"), "quality_rules"))


def _references(measured: DataFrame) -> dict[str, tuple[list[float], list[float]]]:
    language = F.when(F.col("lang").isin(*LANGUAGES), F.col("lang")).otherwise("")
    rows = measured.where(F.col("__n_words") >= MIN_WORDS).withColumn("lang", language)
    bins = [(name, i) for name, n in (("__classes", len(CHARACTER_CLASSES) + 1),
                                      ("__common", len(COMMON_WORDS) + 1)) for i in range(n)]
    shares = rows.select("lang", *(F.round(F.col(name)[i], 3).alias(f"{name}{i}") for name, i in bins))
    medians = shares.rollup("lang").agg(*(F.percentile(f"{name}{i}", F.lit(0.5)) for name, i in bins))

    def scaled(values: list[float]) -> list[float]:
        return [v / (sum(values) or 1.0) for v in values]

    cut = 1 + len(CHARACTER_CLASSES) + 1
    return {_POOLED if r["lang"] is None else r["lang"]: (scaled(list(r[1:cut])), scaled(list(r[cut:])))
            for r in medians.collect() if r["lang"] != "" and r[1] is not None}


def jensen_shannon(p: Column, q: Column) -> Column:
    """The Jensen-Shannon distance (base 2, from 0 to 1) of two histograms."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    total = F.aggregate(terms, F.lit(0.0), lambda s, t: s + t)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def _repeated_words(hashes: Column, order: Column, window: int) -> Column:
    """Words inside windows that occur twice or more; ``order`` is ``hashes`` sorted."""
    def same(s: Column, i: Column) -> Column:
        return F.coalesce(F.get(order, i)["h"] == s["h"], F.lit(False))

    twice = F.filter(order, lambda s, i: same(s, i - 1) | same(s, i + 1))
    at = F.sort_array(F.transform(twice, lambda s: s["i"]))
    start = F.struct(F.lit(-window).alias("last"), F.lit(0).alias("n"))
    covered = F.aggregate(at, start, lambda acc, i: F.struct(
        i.alias("last"), (acc["n"] + F.least(F.lit(window), i - acc["last"])).alias("n")))
    return F.when(order.isNull(), 0).otherwise(covered["n"])


def _window_hashes(docs: DataFrame, window: int) -> DataFrame:
    """``docs`` with ``__hashes``, a hash of every ``window`` consecutive ``__words``.

    Hashes of 1, 2, 4, ... words are joined to longer ones, a step per column, so the
    work per word does not depend on the text's length.
    """
    docs = docs.withColumn("__hashes", F.transform("__words", lambda w: F.xxhash64(w)))
    covered = 1
    while covered < window:
        step = min(covered, window - covered)
        docs = docs.withColumn("__hashes", F.transform(
            "__hashes", lambda h, i: F.xxhash64(h, F.get("__hashes", i + step))))
        covered += step
    # The last ones reach past the end.
    whole = F.greatest(F.size("__words") - (window - 1), F.lit(0))
    return docs.withColumn("__hashes", F.slice("__hashes", 1, whole))


def _measured(docs: DataFrame, window: int) -> DataFrame:
    """``docs`` with the numbers that references and verdicts are made from, in
    columns that begin with ``__``."""
    text = F.coalesce("text", F.lit(""))
    # Only texts in which some window repeats are sorted.
    order = F.when(F.size(F.array_distinct("__hashes")) < F.size("__hashes"), F.sort_array(
        F.transform("__hashes", lambda h, i: F.struct(h.alias("h"), (i + 1).alias("i")))))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return (_window_hashes(_with_histograms(docs), window)
            .withColumns({"__lines": lines, "__order": order})
            .withColumns({
                "__n_words": F.size("__words"),
                "__word_chars": F.length("__chars"),
                "__n_symbols": F.length(F.regexp_replace("__rare", r"[^#*$%&|<>]+", "")),
                "__n_dup_lines": F.size("__lines") - F.size(F.array_distinct("__lines")),
                "__n_repeat_words": _repeated_words(F.col("__hashes"), F.col("__order"), window)})
            .drop("__words", "__chars", "__rare", "__hashes", "__lines", "__order"))


def judge(docs: DataFrame, references: dict[str, tuple[list[float], list[float]]],
          window: int = 8) -> DataFrame:
    """``docs`` with a struct ``rules`` (an input column of that name is replaced).

    Its fields: ``n_words``; ``word_chars``, code points in words; ``n_symbols``,
    characters of ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an
    earlier line; ``n_repeat_words``, words in ``window``-word sequences that the
    text holds twice or more; ``base_failed``, under 20 words or over 30% of them
    repeated; ``class_distance`` and ``word_distance`` from the language's
    reference, null for texts too short to judge or when there is no reference;
    ``kept``. A null text counts as empty and fails; a null or unknown language
    is compared with the pooled reference. Equal rows get equal verdicts.

    Rows are stored with their measures first. Otherwise a filter on the verdict would
    split a text again for every measure that it looks at.
    """
    return _judged(stored(_measured(docs, window), "quality_rules"), references)


def _judged(measured: DataFrame, references: dict[str, tuple[list[float], list[float]]]) -> DataFrame:
    def reference(part: int) -> Column:
        value = F.lit(None).cast("array<double>")
        if _POOLED in references:
            value = F.array(*map(F.lit, references[_POOLED][part]))
        for lang, histograms in references.items():
            if lang != _POOLED:
                value = F.when(F.col("lang") == lang,
                               F.array(*map(F.lit, histograms[part]))).otherwise(value)
        return value

    n_words, n_repeat, word_chars = (F.col(f"__{c}") for c in ("n_words", "n_repeat_words", "word_chars"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed = (n_words < 20) | (100 * n_repeat > 30 * n_words)
    far = ((F.coalesce("__class_distance", F.lit(0.0)) > MAX_CLASS_DISTANCE)
           | (F.coalesce("__word_distance", F.lit(0.0)) > MAX_WORD_DISTANCE))
    return (measured
            .withColumns({
                "__class_distance": F.when(word_chars >= MIN_CHARACTERS, jensen_shannon(
                    F.col("__classes"), reference(0))),
                "__word_distance": F.when(n_words >= MIN_WORDS, jensen_shannon(
                    F.col("__common"), reference(1)))})
            .withColumn("rules", F.struct(
                *(F.col(f"__{c}").cast("long").alias(c) for c in counts),
                failed.alias("base_failed"),
                F.col("__class_distance").alias("class_distance"),
                F.col("__word_distance").alias("word_distance"),
                (~failed & ~far).alias("kept")))
            .drop("__classes", "__common", "__class_distance", "__word_distance", *(f"__{c}" for c in counts)))


def accepted(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, judged by the references of all of them.

    Rows are stored with their measures: that costs less than measuring them again.
    """
    measured = stored(_measured(docs, 8), "quality_rules")
    return _judged(measured, _references(measured)).where("rules.kept").select(*docs.columns)


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    measured = stored(_measured(docs, 8).drop("text"), "quality_rules")
    return _judged(measured, _references(measured)).select("doc_id", "rules.*")
