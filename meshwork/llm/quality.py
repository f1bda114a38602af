"""Quality rules: counts that any text must pass, then a likelihood ratio against trusted text.

Words and neighbouring word pairs are hashed into buckets.  Two multinomials over the
buckets, one of trusted documents and one of the whole corpus, give every bucket a log
ratio; a document's score is the mean over its words and pairs, so long and short texts
compare.  Every document is held against one fixed threshold: no sampling, no random draw.

A mean hides a few abusive words in a long text, so single words are judged too.  Labelled
documents show which words toxic texts use and others don't, and one of these is enough to
reject a document.

Everything here is built from DataFrame functions, and texts are never shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spaces between words: the space and U+0009 to U+000D.
SPACE = r"[\t-\r ]+"
SYMBOLS = r"[#*$%&|<>]"
BUCKETS = 10_000
#: Labelled documents taken as trusted text at most; the corpus side always counts every document.
TRUSTED_DOCUMENTS = 20_000
THRESHOLD = -0.08
#: Toxic documents, and as many others, from which toxic words are learned at most.
TOXIC_DOCUMENTS = 20_000
#: A toxic word's least log-likelihood ratio (G squared) against one that both kinds use alike, and
#: the least log of its share of toxic documents over its share of the others.
TOXIC_EVIDENCE, TOXIC_RATIO = 20.0, 3.0


def words(text: Column) -> Column:
    """Words between spaces, as an array (null: none)."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def _runs(length: int) -> Column:
    """Hash of each word in ``_one`` with the ``length - 1`` behind it (past the end: null)."""
    return F.transform("_one", lambda h, i: F.xxhash64(h, *(F.get("_one", i + k) for k in range(1, length))))


def _hashed(docs: DataFrame) -> DataFrame:
    """Adds ``_words`` and ``_one``, their hashes."""
    docs = docs.withColumn("_words", words(F.col("_text")))
    return docs.withColumn("_one", F.transform("_words", lambda w: F.xxhash64(w)))


def trusted_ids(labels: DataFrame, most: int = TRUSTED_DOCUMENTS) -> DataFrame:
    """Ids of at most ``most`` documents labelled good and not toxic, chosen by a hash of the id."""
    return _some_ids(labels.where((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)), most)


def _some_ids(labels: DataFrame, most: int) -> DataFrame:
    ids = labels.where(F.col("doc_id").isNotNull()).select("doc_id").distinct()
    return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def _letter_runs(text: Column) -> Column:
    """Hashes of the different words in a text, in lower case and without marks around them."""
    runs = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+"), F.lit(0))
    return F.transform(F.array_distinct(runs), lambda w: F.xxhash64(w))


def toxic_words(docs: DataFrame, labels: DataFrame, most: int = TOXIC_DOCUMENTS) -> list[int]:
    """Hashes of the words that mark toxic documents, learned from at most ``most`` of each kind.

    Without documents of both kinds there are none.
    """
    toxic = _some_ids(labels.where("toxic = 1"), most).withColumn("_toxic", F.lit(1))
    others = _some_ids(labels.where("toxic = 0"), most).withColumn("_toxic", F.lit(0))
    marks = F.broadcast(toxic.union(others))
    sizes = {r["_toxic"]: r["count"] for r in docs.join(marks, "doc_id").groupBy("_toxic").count().collect()}
    if len(sizes) < 2:
        return []
    words = docs.select("doc_id", "text").join(marks, "doc_id").select("_toxic", F.explode(_letter_runs(F.col("text"))).alias("word"))
    counts = words.groupBy("word").agg(F.sum("_toxic").alias("a"), F.sum(1 - F.col("_toxic")).alias("b"))
    share, n = sizes[1] / (sizes[0] + sizes[1]), F.col("a") + F.col("b")
    part = lambda k, expected: F.when(k > 0, k * F.log(k / (n * expected))).otherwise(0.0)
    evidence = 2 * (part(F.col("a"), share) + part(F.col("b"), 1 - share))
    ratio = F.log((F.col("a") + 0.5) / (sizes[1] + 1)) - F.log((F.col("b") + 0.5) / (sizes[0] + 1))
    found = counts.where((evidence >= TOXIC_EVIDENCE) & (ratio >= TOXIC_RATIO)).select("word")
    return sorted(r["word"] for r in found.collect())


def log_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Log of trusted over corpus probability for each bucket, from all documents.

    ``trusted`` holds ids and must be small (see :func:`trusted_ids`): it is broadcast.
    The counts come back as one row per bucket.  Without trusted text all ratios are 0.
    """
    mark = F.broadcast(trusted.select("doc_id", F.lit(1).alias("_good")))
    rows = _hashed(docs.select("doc_id", F.col("text").alias("_text"))).join(mark, "doc_id", "left")
    rows = rows.select(F.coalesce("_good", F.lit(0)).alias("good"), F.explode(F.concat("_one", _runs(2))).alias("hash"))
    counts = rows.groupBy(F.pmod("hash", F.lit(buckets)).alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("good").alias("good")
    )
    corpus, good = np.zeros(buckets), np.zeros(buckets)
    for row in counts.toLocalIterator():
        corpus[row["bucket"]], good[row["bucket"]] = row["n"], row["good"]
    if not good.any():
        return np.zeros(buckets)
    # Trusted counts lean on the corpus's shares, by one count a bucket on average.
    share = corpus / corpus.sum()
    trusted = (good + buckets * share) / (good.sum() + buckets)
    return np.log(np.divide(trusted, share, out=np.ones(buckets), where=share > 0))


def _repeated_words(bits: Column) -> Column:
    """Words that lie in a 5-word window found twice or more in the text.

    A window's hash and place share one long, with ``bits`` for the place, so that one sort
    of plain numbers brings equal windows together.
    """
    windows = F.slice(_runs(5), F.lit(1), F.greatest(F.size("_one") - 4, F.lit(0)))
    places = F.sort_array(F.transform(
        windows, lambda h, i: F.call_function("shiftleft", h, bits).bitwiseOR(i.cast("bigint"))
    ))
    n = F.greatest(F.size("_one") - 5, F.lit(0))
    hash_of = lambda x: F.call_function("shiftright", x, bits)
    place_of = lambda x: x - F.call_function("shiftleft", hash_of(x), bits)
    return F.transform(F.array(places), lambda p: F.transform(F.array(F.flatten(F.filter(
        F.zip_with(
            F.slice(p, F.lit(1), n), F.slice(p, F.lit(2), n),
            lambda a, b: F.when(hash_of(a) == hash_of(b), F.array(place_of(a), place_of(b))),
        ), lambda x: x.isNotNull(),
    ))), lambda starts: F.aggregate(
        F.sort_array(starts), F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("n")),
        lambda s, i: F.struct((i + 5).alias("end"), (s["n"] + i + 5 - F.greatest(s["end"], i)).alias("n")),
        lambda s: s["n"],
    ))[0])[0]


def with_quality(docs: DataFrame, ratios: np.ndarray, threshold: float = THRESHOLD,
                 toxic: Sequence[int] = ()) -> DataFrame:
    """Adds the struct column ``quality`` to every document.

    Its fields: ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_toxic_words,
    base_failed, score, kept``.  A text with any of the ``toxic`` words (see
    :func:`toxic_words`) is not kept; ``n_toxic_words`` counts the different ones.  A null or wordless text has zero counts and fails.  An input column named
    ``quality`` is replaced; all other columns stay, and repeated rows are judged each.
    """
    rows = _hashed(docs.withColumn("_text", F.coalesce("text", F.lit(""))))
    rows = rows.withColumn("_bits", F.length(F.bin(F.size("_one"))))
    rows = rows.withColumn("_lines", F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\t-\r ]")))
    counts = {
        "n_words": F.size("_one"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.length("_text") - F.length(F.regexp_replace("_text", SYMBOLS, "")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": _repeated_words(F.col("_bits")),
        "n_toxic_words": F.size(F.array_intersect(
            _letter_runs(F.col("_text")), F.from_json(F.lit(json.dumps([*toxic])), "array<bigint>")
        )) if toxic else F.lit(0),
    }
    table = F.from_json(F.lit(json.dumps(ratios.tolist())), "array<double>")
    ratio = lambda h: F.get(table, F.pmod(h, F.lit(len(ratios))).cast("int"))
    total = F.aggregate(
        F.transform("_one", lambda h, i: ratio(h) + ratio(F.xxhash64(h, F.get("_one", i + 1)))),
        F.lit(0.0), lambda s, x: s + x,
    )
    # Columns of their own, not fields of a struct, so that each is worked out once.
    rows = rows.select(
        *(F.col(f"`{c}`") for c in docs.columns if c.lower() != "quality"),
        *(c.cast("bigint").alias(f"_{name}") for name, c in counts.items()), total.alias("_total"),
        # Keeps a filter on the verdict above this step: below it, Spark would work the arrays
        # out anew for every word.
        F.monotonically_increasing_id().alias("_row"),
    )
    n_words = F.col("_n_words")
    failed = (n_words < 10) | (100 * F.col("_n_repeat_words") > 20 * n_words)
    score = F.when(n_words == 0, 0.0).otherwise(F.col("_total") / (2 * n_words))
    return rows.withColumn("quality", F.struct(
        *(F.col(f"_{name}").alias(name) for name in counts), failed.alias("base_failed"), score.alias("score"),
        (~failed & (score >= threshold) & (F.col("_n_toxic_words") == 0) & (F.col("_row") >= 0)).alias("kept"),
    )).drop(*(f"_{name}" for name in counts), "_total", "_row")
