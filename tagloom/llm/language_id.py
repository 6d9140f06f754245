"""Language identification with interpolated Kneser-Ney character models.

Every labelled text counts: tasks count the character n-grams of their distinct
words, Spark adds the counts up, and all of them make one model per language.
All models share sorted arrays of n-gram hashes, with a column of
log-probabilities for each language, so one binary search serves them all.
Models with too many n-grams to send to every task stay tables, which are joined
with the n-grams of the texts.

A text gets the language with the lowest cross-entropy per character.  Each
model also knows the entropy of its own language and of the nearest other one;
a text beyond the middle between them is marked as not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.session import fresh_folder

ORDER = 4
#: Models with more n-grams of the highest order, all languages together, are joined instead of sent to the tasks.
MAX_SENT_NGRAMS = 400_000
DISCOUNT = 0.75
FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Characters whose evidence the score counts; more would make every score 0 or 1.
SCORED_CHARS = 40
PREDICTED = "doc_id long, held_out boolean, lang_pred string, score double, entropy double, accepted boolean"


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Lower-case runs of letters with their marks: each one's number, the distinct ones, and where texts end."""
    lower = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    parts = pc.split_pattern(pc.replace_substring_regex(lower, r"^\pM+|[^\pL\pM]+\pM*", " "), " ")
    coded = parts.values.dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary, parts.offsets.to_numpy()


def word_codes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of each word between blanks, and how many a word has; an empty word has none."""
    padded = [f"{' ' * (ORDER - 1)}{w} " if w else "" for w in words.to_pylist()]
    sizes = np.fromiter(map(len, padded), np.int64, len(padded))
    return np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32), sizes


def run_hashes(codes: np.ndarray, order: int) -> np.ndarray:
    """A hash of the ``order`` characters that end at each place."""
    found = np.zeros(len(codes), np.uint64)
    for back in range(order - 1, -1, -1):
        found = (found + np.roll(codes, back).astype(np.uint64) + np.uint64(1)) * FACTOR
    return found


def _row_hashes(rows: np.ndarray) -> np.ndarray:
    return run_hashes(rows.ravel(), rows.shape[1])[rows.shape[1] - 1::rows.shape[1]] if rows.shape[1] else np.zeros(len(rows), np.uint64)


def _sums(at: np.ndarray, size: int, values: np.ndarray) -> np.ndarray:
    """Rows of ``values`` added up by ``at``."""
    return np.stack([np.bincount(at, v, size) for v in values.T], axis=1)


def highest_entropies(spent: np.ndarray) -> np.ndarray:
    """The highest entropy per character at which a text still counts as a language's.

    ``spent`` has the entropy of each language's texts (rows) in every model.
    """
    own = np.diag(spent).copy()
    np.fill_diagonal(spent, np.inf)
    return (own + (np.maximum(spent.min(axis=0), own) if len(own) > 1 else 2 * own)) / 2


class Models:
    """Character models of several languages over shared, sorted hash arrays."""

    def __init__(self, langs: list[str], grams: list[str], lang: np.ndarray, count: np.ndarray) -> None:
        self.langs = langs
        rows = np.frombuffer("".join(grams).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, ORDER)
        self.floor = -np.log2(max(2, len(np.unique(rows))))
        counts = np.zeros((len(rows), len(langs)))
        counts[np.arange(len(rows)), lang] = count
        levels = []
        while rows.shape[1]:
            keys, first, at = np.unique(_row_hashes(rows), return_index=True, return_inverse=True)
            rows, counts = rows[first], _sums(at, len(keys), counts)
            levels.append((keys, rows, counts))
            # A shorter n-gram counts once for each character that stands before it.
            rows, counts = rows[:, 1:], (counts > 0).astype(float)
        #: For each order: n-gram hashes and log-probabilities, context hashes and logs of what they leave to shorter ones.
        self.tables: list[tuple[np.ndarray, ...]] = []
        for keys, rows, counts in reversed(levels):
            contexts, at = np.unique(_row_hashes(rows[:, :-1]), return_inverse=True)
            total, kinds = _sums(at, len(contexts), counts), _sums(at, len(contexts), (counts > 0).astype(float))
            left = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            lower = 2.0 ** self.floor
            if self.tables:
                known, logs = self.tables[-1][:2]
                lower = np.exp2(logs[np.searchsorted(known, _row_hashes(rows[:, 1:]))])
            p = np.maximum(counts - DISCOUNT, 0) / np.maximum(total[at], 1) + left[at] * lower
            self.tables.append((keys, np.log2(p).astype(np.float32), contexts, np.log2(left).astype(np.float32)))
        keys, _, counts = levels[0]
        spent = -(counts.T @ self.tables[-1][1]) / np.maximum(1, counts.sum(axis=0))[:, None]
        self.most = highest_entropies(spent)

    def word_scores(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """log2 of each word's probability in every language, and its scored characters."""
        codes, sizes = word_codes(words)
        scores = np.zeros((len(codes), len(self.langs)), np.float32)
        runs = [run_hashes(codes, k) for k in range(ORDER + 1)]
        left = np.arange(len(codes))
        for order in range(ORDER, 0, -1):
            keys, logs, contexts, rest = self.tables[order - 1]
            own = runs[order][left]
            at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
            hit = keys[at] == own
            scores[left[hit]] += logs[at[hit]]
            left = left[~hit]
            before = runs[order - 1][left - 1]
            at = np.minimum(np.searchsorted(contexts, before), len(contexts) - 1)
            hit = contexts[at] == before
            scores[left[hit]] += rest[at[hit]]
        scores[left] += np.float32(self.floor)
        starts = np.cumsum(sizes) - sizes
        real = np.flatnonzero(sizes)
        for k in range(ORDER - 1):
            scores[starts[real] + k] = 0
        sums = np.zeros((len(sizes), len(self.langs)), np.float32)
        if len(real):
            sums[real] = np.add.reduceat(scores, starts[real], axis=0)
        return sums, np.maximum(0, sizes - ORDER + 1)

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text in every language, and its scored characters."""
        at, words, bounds = split_words(texts)
        scores, sizes = self.word_scores(words)
        ends = np.concatenate([[0], np.cumsum(sizes[at])])
        chars = ends[bounds[1:]] - ends[bounds[:-1]]
        bits = np.zeros((len(texts), len(self.langs)))
        for k in range(len(self.langs)):
            run = np.concatenate([[0.0], np.cumsum(scores[at, k], dtype=float)])
            bits[:, k] = run[bounds[:-1]] - run[bounds[1:]]
        return bits / np.maximum(chars, 1)[:, None], chars


def count_ngrams(labelled: DataFrame, each: bool = False) -> DataFrame:
    """How often each language's texts (lang, text) have each n-gram of the highest order.

    With ``each``, rows are counted one by one and not added up.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, words, bounds = split_words(batch.column("text"))
            langs = batch.column("lang").dictionary_encode()
            owner = np.repeat(langs.indices.to_numpy(), np.diff(bounds)).astype(np.int64)
            codes, sizes = word_codes(words)
            keys, gram = np.unique(run_hashes(codes, ORDER), return_inverse=True)
            place = np.zeros(len(keys), np.int64)
            place[gram] = np.arange(len(codes))
            whole = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes) >= ORDER - 1
            text = codes.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                uses = np.bincount(at[owner == k], minlength=len(words))
                n = np.bincount(gram[whole], np.repeat(uses, sizes)[whole], len(keys)).astype(np.int64)
                used = np.flatnonzero(n)
                grams = [text[i - ORDER + 1:i + 1] for i in place[used].tolist()]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(grams, pa.string()), pa.array(n[used])], names=["lang", "gram", "n"])

    def count_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return count(batch.slice(k, 1) for batch in batches for k in range(batch.num_rows))

    counted = labelled.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL").mapInArrow(
        count_each if each else count, "lang string, gram string, n long")
    return counted if each else counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def fit_models(counted: DataFrame) -> Models | None:
    """Models of every language in ``counted`` (lang, gram, n); None if it is empty."""
    every = counted.orderBy("lang", "gram").toArrow()
    if not every.num_rows:
        return None
    langs = sorted(pc.unique(every.column("lang")).to_pylist())
    at = pc.index_in(every.column("lang"), pa.array(langs)).to_numpy()
    return Models(langs, every.column("gram").to_pylist(), at, every.column("n").to_numpy().astype(float))


def score_ngrams(counted: DataFrame, grams: DataFrame, langs: list[str]) -> DataFrame:
    """log2 of each n-gram's probability in every language, as (gram, logs), by the models of ``counted``.

    The same models as ``Models``, as tables: for each order the n-grams'
    log-probabilities by language, and what their contexts leave to shorter ones.
    """
    spark = counted.sparkSession

    def kept(df: DataFrame) -> DataFrame:
        folder = fresh_folder(spark, "language-models")
        df.write.parquet(folder)
        return spark.read.parquet(folder)

    levels = [counted]
    for _ in range(ORDER - 1):
        levels.append(kept(levels[-1].groupBy("lang", F.expr("substring(gram, 2)").alias("gram")).agg(F.count("*").alias("n"))))
    floor = -float(np.log2(max(2, levels[-1].select("gram").distinct().count())))
    by_lang = lambda df, key, value: df.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("lang", value))).alias(value))
    scored, lower, logs = grams, None, None
    for order, level in enumerate(reversed(levels), 1):
        level = level.withColumns({"context": F.substring("gram", 1, order - 1), "shorter": F.expr("substring(gram, 2)")})
        left = kept(level.groupBy("lang", "context").agg(F.sum("n").alias("total"), (DISCOUNT * F.count("*") / F.sum("n")).alias("left")))
        level = level.join(F.broadcast(left) if order == 1 else left, ["lang", "context"])
        level = level.withColumn("lower", F.lit(2.0 ** floor)) if lower is None else level.join(lower, ["lang", "shorter"])
        found = kept(level.select("lang", "gram", ((F.col("n") - DISCOUNT) / F.col("total") + F.col("left") * F.col("lower")).alias("p")))
        lower = found.select("lang", F.col("gram").alias("shorter"), F.col("p").alias("lower"))
        p, rest = f"p{order}", f"left{order}"
        own = by_lang(found.withColumn(p, F.log2("p")), "gram", p).withColumnRenamed("gram", "own")
        before = by_lang(left.withColumn(rest, F.log2("left")), "context", rest)
        scored = scored.withColumns({"own": F.substring("gram", ORDER - order + 1, order), "context": F.substring("gram", ORDER - order + 1, order - 1)})
        scored = scored.join(own, "own", "left").join(F.broadcast(before) if order == 1 else before, "context", "left").drop("own", "context")

    def log(lang: str) -> Column:
        found = F.lit(floor)
        for order in range(1, ORDER + 1):
            value = lambda name: F.try_element_at(f"{name}{order}", F.lit(lang))
            found = F.coalesce(value("p"), F.coalesce(value("left"), F.lit(0.0)) + found)
        return found

    return kept(scored.select("gram", F.array(*map(log, langs)).alias("logs")))


def joined_entropies(rows: DataFrame, counted: DataFrame) -> tuple[list[str], np.ndarray, DataFrame]:
    """Languages, their highest entropies, and ``rows`` with ``bits`` (entropy in every language) and ``chars`` instead of text."""
    spark = rows.sparkSession
    folder, grams = fresh_folder(spark, "numbered-texts"), fresh_folder(spark, "text-ngrams")
    rows.withColumn("row", F.monotonically_increasing_id().cast("string")).write.parquet(folder)
    numbered = spark.read.parquet(folder)
    count_ngrams(numbered.select(F.col("row").alias("lang"), "text"), each=True).write.parquet(grams)
    used = spark.read.parquet(grams)
    langs = [r["lang"] for r in counted.select("lang").distinct().orderBy("lang").collect()]
    scored = score_ngrams(counted, used.select("gram").distinct(), langs)
    sums = [(-F.sum(F.col("n") * F.col("logs")[k]) / F.sum("n")) for k in range(len(langs))]
    entropies = lambda df: df.join(scored, "gram").groupBy("lang").agg(F.array(*sums).alias("bits"), F.sum("n").alias("chars"))
    spent = np.array([r["bits"] for r in entropies(counted).orderBy("lang").collect()])
    found = numbered.drop("text").join(entropies(used).withColumnRenamed("lang", "row"), "row", "left").drop("row")
    return langs, highest_entropies(spent), found


def identify_languages(docs: DataFrame, held_out: str = "pmod(crc32(cast(doc_id AS string)), 5) = 0") -> DataFrame:
    """Predict the language of every row of ``docs`` (doc_id, text, lang).

    Learns from the rows where ``held_out`` is false and lang isn't null, and
    predicts from the text alone: doc_id, held_out, lang_pred, score (0 to 1),
    entropy (bits per character) and accepted.  A text without a letter, or any
    text if nothing could be learnt, is ``und`` with score 0.  Equal entropies go
    to the first language in alphabetical order.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"), "text", "lang")
    folder = fresh_folder(docs.sparkSession, "language-ngrams")
    count_ngrams(rows.where("NOT held_out")).write.parquet(folder)
    counted, rows = docs.sparkSession.read.parquet(folder), rows.drop("lang")
    models = None
    if counted.count() > MAX_SENT_NGRAMS:
        langs, most, rows = joined_entropies(rows, counted)
    elif models := fit_models(counted):
        langs, most = models.langs, models.most
    else:
        langs, most = [], np.zeros(0)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            lang, score, lowest, accepted = np.full(n, "und", object), np.zeros(n), np.full(n, np.nan), np.zeros(n, bool)
            if langs:
                if models:
                    bits, chars = models.entropies(batch.column("text"))
                else:
                    chars = batch.column("chars").fill_null(0).to_numpy()
                    bits = np.array([x or [0.0] * len(langs) for x in batch.column("bits").to_pylist()]).reshape(n, len(langs))
                best, some = bits.argmin(axis=1), chars > 0
                low = bits[np.arange(n), best]
                more = np.exp2(-(bits - low[:, None]) * np.minimum(chars, SCORED_CHARS)[:, None])
                lang[some] = np.array(langs, object)[best[some]]
                score[some], lowest[some] = 1 / more.sum(axis=1)[some], low[some]
                accepted = some & (low <= most[best])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("held_out"), pa.array(lang, pa.string()), pa.array(score),
                pa.array(lowest, from_pandas=True), pa.array(accepted),
            ], names=[x.split()[0] for x in PREDICTED.split(", ")])

    return rows.mapInArrow(predict, PREDICTED)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the language of the whole ``documents`` table of a folder."""
    return identify_languages(spark.read.parquet(f"{tables}/documents.parquet"))
