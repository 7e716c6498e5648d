"""Quality rules for texts: simple counts and how far a text strays from its language.

The reference of a language is learned from all of its documents: the shares of
seven character classes, and the shares of its common words.  A text is compared
with its language's reference by the Jensen-Shannon distance (0 to 1) of both
histograms.  Texts too short for a stable histogram aren't judged that way.

How far a text's common words may stray is learned per language from texts of like
length, as short texts stray more by chance.  A text without any common word is
always out.

Reference languages are codes of two or three small letters, so there are at
most 18,252, each with fewer than 1/``common_share`` words: the references are
always small enough to be broadcast.

Defined results: null and empty texts have zero counts and fail the base rules;
documents without such a language code (null, or another form) share one reference
of their own; repeated rows give repeated rows; an empty
table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zipflow.llm.expressions import SPACE, let, whole_text, words
from zipflow.sinks.store import materialize

#: Character classes besides a-z and blanks, which come first, and all that is left over, which comes last.
CLASSES = ("\\p{Lu}", "[\\p{L}&&[^\\p{Lu}]]", "\\p{N}", "[.,;:!?'\"()-]", "[\\n\\t]")
WINDOW = 8


def class_counts(text: Column) -> Column:
    """Characters of each class."""
    def count(rest: Column) -> Column:
        found = [F.char_length(text) - F.char_length(rest)]
        for one in CLASSES:
            left = F.regexp_replace(rest, one, "")
            found.append(F.char_length(rest) - F.char_length(left))
        listed = F.array(*[f.cast("double") for f in found])
        return let(listed, lambda c: F.concat(c, F.array(
            F.char_length(text) - F.aggregate(c, F.lit(0.0), lambda a, x: a + x))))

    return let(F.regexp_replace(text, "[a-z\\x20]+", ""), count)


def distance(one: Column, other: Column) -> Column:
    """Jensen-Shannon distance, base 2, of two histograms; 0 if either is empty, null if ``other`` is."""
    def total(h: Column) -> Column:
        return F.aggregate(h, F.lit(0.0), lambda a, x: a + x)

    def part(x: Column, middle: Column) -> Column:
        return F.when(x > 0, x * F.log2(x / middle)).otherwise(0.0)

    def diverge(h: Column) -> Column:
        terms = F.zip_with(h["one"], h["other"], lambda x, y: let(F.struct(
            (x / h["a"]).alias("p"), (y / h["b"]).alias("q")), lambda s: (
                part(s["p"], (s["p"] + s["q"]) / 2) + part(s["q"], (s["p"] + s["q"]) / 2)) / 2))
        return F.when((h["a"] > 0) & (h["b"] > 0), F.sqrt(F.greatest(total(terms), F.lit(0.0)))).otherwise(0.0)

    summed = let(F.struct(one.alias("one"), other.alias("other")), lambda h: F.struct(
        h["one"].alias("one"), h["other"].alias("other"), total(h["one"]).alias("a"), total(h["other"]).alias("b")))
    return F.when(other.isNotNull(), let(summed, diverge))


def repeated_words(tokens: Column) -> Column:
    """Words covered by windows of eight words that occur twice or more in the text."""
    def covered(hashes: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW),
                              lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))
        return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(spread(w)))

    def spread(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(placed, lambda p: F.array_sort(F.transform(F.filter(p, lambda e, k: (
            F.coalesce(F.get(p, k - 1)["h"] == e["h"], F.lit(False))
            | F.coalesce(F.get(p, k + 1)["h"] == e["h"], F.lit(False)))), lambda e: e["i"])))
        return let(twice, lambda at: F.aggregate(F.transform(at, lambda i, k: F.least(
            F.coalesce(F.get(at, k + 1) - i, F.lit(WINDOW)), F.lit(WINDOW))), F.lit(0), lambda a, x: a + x))

    hashes = F.transform(tokens, lambda w: F.xxhash64(w))
    return F.when(F.size(tokens) < WINDOW, 0).otherwise(let(hashes, covered)).cast("long")


def _code(lang: Column) -> Column:
    return F.when(lang.rlike("^[a-z]{2,3}$"), lang).otherwise("")


def references(docs: DataFrame, text: str = "text", lang: str = "lang", common_share: float = 0.005) -> DataFrame:
    """``lang, classes, common, shares`` of each reference language; '' stands for documents without one.

    ``common`` lists the words that make up at least ``common_share`` of the
    language's words, ``shares`` their shares and that of all other words.
    """
    rows = docs.select(_code(F.col(lang)).alias("lang"), whole_text(F.col(text)).alias("text"))
    sums = rows.select("lang", class_counts(F.col("text")).alias("c")).groupBy("lang").agg(
        *[F.sum(F.get("c", F.lit(i))).alias(f"c{i}") for i in range(len(CLASSES) + 2)])
    counts = (rows.select("lang", F.explode(F.split(F.lower("text"), f"[{SPACE}]+", -1)).alias("word"))
              .where("word != ''").groupBy("lang", "word").agg(F.count("*").alias("n")))

    def gathered(classes: DataFrame, words_: DataFrame) -> DataFrame:
        total = words_.groupBy("lang").agg(F.sum("n").alias("total"))
        common = (words_.join(F.broadcast(total), "lang").where(F.col("n") >= common_share * F.col("total"))
                  .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("word", (F.col("n") / F.col("total")).alias("p"))))
                                       .alias("w")))
        return classes.join(common, "lang", "left").select(
            "lang", F.array(*[F.col(f"c{i}").cast("double") for i in range(len(CLASSES) + 2)]).alias("classes"),
            F.coalesce(F.col("w.word"), F.array().cast("array<string>")).alias("common"),
            F.coalesce(F.col("w.p"), F.array().cast("array<double>")).alias("p"))

    return gathered(sums, counts).select("lang", "classes", "common", F.concat("p", F.array(
        1 - F.aggregate("p", F.lit(0.0), lambda a, x: a + x))).alias("shares"))


def _word_limits(counted: DataFrame, known: DataFrame, least_texts: int = 30) -> DataFrame:
    """``lang, size, bare, limit``: the largest usual word distance of a language's texts of one size class.

    ``bare`` is the distance of a text without common words.  The limit is the upper fence of
    the texts' own distances (1.5 quartile ranges above the upper quartile), but at least half of
    ``bare`` and at most ``bare``, which also holds where there are too few texts.
    """
    own = counted.where("judged").groupBy("lang", "size").agg(
        F.count("*").alias("n"), F.percentile_approx("word_distance", [0.25, 0.75]).alias("q"))
    none = F.concat(F.transform("common", lambda w: F.lit(0.0)), F.array(F.lit(1.0)))
    bare = known.where(F.size("common") > 0).select("lang", distance(none, F.col("shares")).alias("bare"))
    low, high = F.get("q", F.lit(0)), F.get("q", F.lit(1))
    fence = F.when(F.col("n") >= least_texts, high + 1.5 * (high - low)).otherwise(F.col("bare"))
    return own.join(F.broadcast(bare), "lang").select(
        "lang", "size", "bare", F.least(F.greatest(fence, F.col("bare") / 2), F.col("bare")).alias("limit"))


def judge(docs: DataFrame, known: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
          most_class: float = 0.3, most_words: float = 0.45, least_words: int = 50) -> DataFrame:
    """Counts and verdict of each document; ``known`` comes from :func:`references`.

    ``kept`` is false for texts that fail the base rules (under 20 words, or over
    30 % of words in repeated windows), and for texts of ``least_words`` or more
    whose characters or common words are further than allowed from the reference:
    more than ``most_class`` or ``most_words``, or than is usual for the words of such texts.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), whole_text(F.col(text)).alias("text"),
                       _code(F.col(lang)).alias("lang"))
    known = materialize(known, "references")
    joined = rows.join(F.broadcast(known), "lang", "left")

    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(f"[^{SPACE}]"))

    def common_counts(padded: Column, n: Column) -> Column:
        def occurrences(word: Column) -> Column:
            key = F.concat(F.lit(" "), word, F.lit(" "))
            return (F.octet_length(padded) - F.octet_length(F.replace(padded, key))) / F.octet_length(key)
        return let(F.transform("common", occurrences), lambda c: F.concat(c, F.array(
            n - F.aggregate(c, F.lit(0.0), lambda a, x: a + x))))

    def measure(tokens: Column) -> Column:
        """All that is counted on words, so that a text is split once."""
        padded = F.concat(F.lit(" "), F.lower(F.array_join(tokens, "  ")), F.lit(" "))
        return F.struct(
            F.size(tokens).cast("long").alias("n_words"), repeated_words(tokens).alias("n_repeat_words"),
            F.char_length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
            let(padded, lambda p: distance(common_counts(p, F.size(tokens).cast("double")), F.col("shares")))
            .alias("word_distance"))

    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measured = joined.select(
        "doc_id", "lang", F.inline(F.array(let(words(F.col("text")), measure))),
        F.char_length(F.regexp_replace("text", "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        distance(class_counts(F.col("text")), F.col("classes")).alias("class_distance"))
    counted = materialize(measured.select(
        "*", failed.alias("base_failed"), (~failed & (F.col("n_words") >= least_words)).alias("judged"),
        F.floor(F.log2(F.greatest("n_words", F.lit(1)))).alias("size")), "counts")
    limited = counted.join(F.broadcast(_word_limits(counted, known)), ["lang", "size"], "left")
    far_words = ((F.col("word_distance") > most_words) | F.coalesce(
        (F.col("word_distance") > F.col("limit")) | (F.col("word_distance") >= F.col("bare")), F.lit(False)))
    strays = F.col("judged") & ((F.col("class_distance") > most_class) | far_words)
    return limited.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~F.coalesce(strays, F.lit(False))).alias("kept"), "class_distance", "word_distance")
