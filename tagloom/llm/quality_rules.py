"""Quality rules: does a text's make-up look like ordinary prose of some language?

Two histograms of every text are compared with references that are measured on
the corpus itself, one reference per language:

* character classes (upper-case letters, other letters, symbols, digits and
  marks, blanks),
* the language's most common words, with everything else in one bin.

The measure is the Jensen-Shannon distance (square root of the divergence with
base-2 logarithms, 0 for equal and 1 for disjoint histograms) to the nearest
language.  A short text fills its histograms too thinly to be judged, so each
comparison has a minimum length below which it never rejects.  How far a text's
words may be from the reference follows from the other texts of its language.

Everything runs as column expressions inside two scans: one finds the common
words, one reduces each text to a narrow row of counts.  The texts are never
shuffled, and only the references reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.session import fresh_folder

BLANKS = "\t\n\x0b\x0c\r"
SYMBOLS = r"[#*$%&|<>]"
#: The character classes of the histogram; letters are all that the others leave.
CLASSES = ["upper", "symbol", "mark", "space", "letter"]
#: Common words are short in every language that writes words apart.
COMMON_LENGTH = 5
#: A word is looked for if this share of a language's texts have it ...
COMMON_IN_TEXTS = 0.3
#: ... and is in the histogram if it makes up this share of the language, so a language has 500 at most.
COMMON_SHARE = 0.002
#: Every text is compared with so many languages, those with the most texts, and with its own.
MAX_LANGUAGES = 200
MIN_CHARS = 200
MIN_WORDS = 40
MAX_CLASS_DISTANCE = 0.17
MAX_WORD_DISTANCE = 0.5
#: A text's words are unusual beyond so many interquartile ranges above the upper quartile of its language ...
FENCE = 3.0
#: ... which are taken as this wide at least: the spread that drawing words at random gives.
MIN_RANGE = 0.4
WINDOW = 5


def _words() -> Column:
    """Runs of characters other than the six ASCII blanks, in order."""
    text = F.coalesce("text", F.lit(""))
    for blank in BLANKS:
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def common_words(docs: DataFrame) -> list[str]:
    """Short words that many texts of some language have, as they are written.

    Counts cover all of ``docs``; rows without a language make up one of their own.
    """
    docs = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), "text")
    texts = docs.groupBy("lang").agg((COMMON_IN_TEXTS * F.count("*")).alias("least"))
    short = F.array_distinct(F.filter(_words(), lambda w: F.length(w) <= COMMON_LENGTH))
    counted = docs.select("lang", F.explode(short).alias("word")).groupBy("lang", "word").count()
    return [r["word"] for r in counted.join(texts, "lang").where("count >= least").select("word").distinct().orderBy("word").collect()]


def _divergence(p: Column, q: Column) -> Column:
    """One bin's part of twice the Jensen-Shannon divergence."""
    part = lambda a: F.when(a > 0, a * F.log2(2 * a / (p + q))).otherwise(0.0)
    return part(p) + part(q)


def _nearest(distances: list[Column]) -> Column:
    """The smallest of the languages' distances, from twice their divergences."""
    return F.sqrt(F.greatest(F.array_min(F.array(*distances)), F.lit(0.0)) / 2)


def _class_distance(shares: list[Column]) -> Column:
    """Distance of the nearest language, each given by its shares of the character classes."""
    return _nearest([
        sum((_divergence(F.col(c) / F.col("n_chars"), one[k]) for k, c in enumerate(CLASSES)), F.lit(0.0)) for one in shares
    ])


def _word_distance(languages: list[Column]) -> Column:
    """Distance of the nearest language, from ``kinds`` (a text's common words) and their ``counts``.

    Each language is a struct of its common words' ``table`` and the share of all ``others``.
    """

    def one(language: Column) -> Column:
        table = language["table"]
        pairs = F.transform(table, lambda e: F.struct(
            F.coalesce(F.get("counts", F.array_position("kinds", e["word"]) - 1), F.lit(0)) / F.col("n_words"), e["q"]
        ))
        start = F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("mine"))
        return F.aggregate(
            pairs, start,
            lambda s, x: F.struct((s["sum"] + _divergence(x["col1"], x["q"])).alias("sum"), (s["mine"] + x["col1"]).alias("mine")),
            lambda s: s["sum"] + _divergence(F.greatest(1.0 - s["mine"], F.lit(0.0)), language["others"]),
        )

    return _nearest([one(language) for language in languages])


def _windows() -> Column:
    """A 64-bit hash of the five words from each place on where five are left."""
    rest = ", ".join(f"get(hashes, i + {k})" for k in range(1, WINDOW))
    return F.expr(f"transform(slice(hashes, 1, greatest(0, size(hashes) - {WINDOW - 1})), (h, i) -> xxhash64(h, {rest}))")


def _repeated_words() -> Column:
    """Words that lie in a window of five words which the text holds at least twice.

    Sorting (hash, start) brings equal windows together; the starts that have an
    equal neighbour cover five words each, fewer where the one before is nearer.
    """
    return F.expr(f"""
        CASE WHEN size(array_distinct(windows)) = size(windows) THEN 0L ELSE
          aggregate(
            sort_array(transform(
              filter(
                transform(array(sort_array(transform(windows, (h, i) -> struct(h AS h, i AS i)))),
                          s -> transform(s, (x, k) -> struct(x.i AS i,
                            coalesce(get(s, k - 1).h = x.h, false) OR coalesce(get(s, k + 1).h = x.h, false) AS twice)))[0],
                x -> x.twice),
              x -> x.i)),
            struct(0L AS n, -{WINDOW} AS last),
            (a, i) -> struct(a.n + least({WINDOW}, i - a.last) AS n, i AS last),
            a -> a.n)
        END""")


def measure_documents(docs: DataFrame, common: list[str]) -> DataFrame:
    """One narrow row of counts for each row of ``docs``, in a single pass over the texts.

    Each step keeps only what later steps need, so a text and its words are
    copied no further than the step that reduces them.
    """
    text = F.coalesce("text", F.lit(""))
    count = lambda pattern: (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return (
        docs.select(
            "doc_id", F.coalesce("lang", F.lit("")).alias("lang"),
            F.length(text).alias("n_chars"),
            count(SYMBOLS + "+").alias("n_symbols"),
            count(r"\p{Lu}+").alias("upper"),
            count(r"[^\p{L}\p{M}\x20\x09-\x0D]+").alias("no_letter"),
            F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0].cast("long").alias("n_dup_lines"),
            _words().alias("words"),
        )
        .select(
            "*",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
            (F.sort_array(F.filter("words", lambda w: w.isin(common))) if common else F.expr("slice(words, 1, 0)")).alias("common"),
        )
        .select(
            "*", _windows().alias("windows"),
            F.expr("""filter(transform(common, (w, i) -> CASE WHEN i = 0 OR w <> get(common, i - 1) THEN i END),
                             i -> i IS NOT NULL)""").alias("firsts"),
        )
        .select(
            "doc_id", "lang", "n_words", "word_chars", "n_chars", "n_symbols", "n_dup_lines",
            _repeated_words().alias("n_repeat_words"), "upper", "no_letter",
            F.transform("firsts", lambda at: F.get("common", at)).alias("kinds"),
            F.transform("firsts", lambda at, i: F.coalesce(F.get("firsts", i + 1), F.size("common")) - at).alias("counts"),
        )
    )


def language_references(measured: DataFrame) -> DataFrame:
    """Per language, the usual shares of the character classes and of the common words, over all texts.

    Returns lang, n (texts), shares (as ``CLASSES``) and words (table of word
    and q, and the share of all others).  A class has the median of its shares in the
    texts, which unusual texts don't move.
    """
    usual = (F.percentile_approx(F.col(c) / F.col("n_chars"), 0.5).alias(c) for c in CLASSES)
    sums = (
        measured.where("n_chars > 0").groupBy("lang").agg(F.count("*").alias("n"), F.sum("n_words").alias("total"), *usual)
        .where("total > 0")
    )
    counted = (
        measured.select("lang", F.explode(F.arrays_zip("kinds", "counts")).alias("x"))
        .groupBy("lang", F.col("x.kinds").alias("word")).agg(F.sum("x.counts").alias("found"))
    )
    common = counted.join(sums.select("lang", "total"), "lang").where(F.col("found") >= COMMON_SHARE * F.col("total"))
    q = F.col("found") / F.col("total")
    words = common.groupBy("lang").agg(F.struct(
        F.sort_array(F.collect_list(F.struct("word", q.alias("q")))).alias("table"), F.greatest(1 - F.sum(q), F.lit(0.0)).alias("others")
    ).alias("words"))
    whole = sum((F.col(c) for c in CLASSES), F.lit(0.0))
    return sums.select("lang", "n", F.array(*(F.col(c) / whole for c in CLASSES)).alias("shares")).join(words, "lang", "left")


def word_limits(distances: DataFrame) -> DataFrame:
    """Per language, the quartile ``usual`` of its texts' word distances, and the limit ``scaled`` for longer texts.

    The fewer words a text has, the further chance takes it from its language:
    the distance falls with the square root of the number of words.  ``scaled``
    holds for the distance times that root.  Equal texts count once.
    """
    texts = distances.where("word_distance IS NOT NULL").select("lang", "n_words", "word_chars", "word_distance").distinct()
    quartiles = F.percentile_approx(F.col("word_distance") * F.sqrt("n_words"), [0.25, 0.75])
    low, high = F.col("quartiles")[0], F.col("quartiles")[1]
    return (
        texts.groupBy("lang").agg(F.percentile_approx("word_distance", 0.75).alias("usual"), quartiles.alias("quartiles"))
        .select("lang", "usual", (high + FENCE * F.greatest(high - low, F.lit(MIN_RANGE))).alias("scaled"))
    )


def judge_documents(docs: DataFrame) -> DataFrame:
    """Judge every row of ``docs`` (doc_id, text, lang; other columns are ignored).

    Returns one row per input row, repeated rows included: doc_id, n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept,
    class_distance, word_distance.  A null or empty text has no words and fails
    the base rules.  Distances are null where a text is below its minimum length
    or where there is no reference; a null distance never rejects.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "text-measures")
    measure_documents(docs, common_words(docs)).write.parquet(folder)
    measured = spark.read.parquet(folder).withColumns({
        "symbol": F.col("n_symbols"),
        "mark": F.col("no_letter") - F.col("n_symbols"),
        "space": F.col("n_chars") - F.col("word_chars"),
        "letter": F.col("word_chars") - F.col("no_letter") - F.col("upper"),
    })
    folder = fresh_folder(spark, "language-references")
    language_references(measured).write.parquet(folder)
    references = spark.read.parquet(folder)
    largest = references.orderBy(F.desc("n"), "lang").limit(MAX_LANGUAGES).collect()
    shares = [F.array(*map(F.lit, r["shares"])) for r in largest]
    table = lambda entries: F.array(*(F.struct(F.lit(w).alias("word"), F.lit(q).alias("q")) for w, q in entries))
    words = [F.struct(table(r["words"]["table"]).alias("table"), F.lit(r["words"]["others"]).alias("others")) for r in largest if r["words"]]
    own = references.where(~F.col("lang").isin([r["lang"] for r in largest])).drop("n")
    n, none = F.col("n_words"), F.lit(None).cast("double")
    folder = fresh_folder(spark, "text-distances")
    nearest = lambda distance, largest, own: F.least(distance(largest) if largest else none, F.when(own.isNotNull(), distance([own])))
    measured.join(own, "lang", "left").withColumns({
        "class_distance": F.when(F.col("n_chars") >= MIN_CHARS, nearest(_class_distance, shares, F.col("shares"))),
        "word_distance": F.when(n >= MIN_WORDS, nearest(_word_distance, words, F.col("words"))),
        "base_failed": (n < 10) | (100 * F.col("n_repeat_words") > 20 * n),
    }).drop("kinds", "counts", "shares", "words").write.parquet(folder)
    judged = spark.read.parquet(folder)
    most = F.least(F.greatest("usual", F.col("scaled") / F.sqrt(n)), F.lit(MAX_WORD_DISTANCE))
    near = (F.coalesce("class_distance", F.lit(0.0)) <= MAX_CLASS_DISTANCE) & F.coalesce(F.col("word_distance") <= most, F.lit(True))
    return judged.join(F.broadcast(word_limits(judged)), "lang", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & near).alias("kept"), "class_distance", "word_distance",
    )


def document_quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Judge the whole ``documents`` table of a folder against its own languages."""
    return judge_documents(spark.read.parquet(f"{tables}/documents.parquet"))
