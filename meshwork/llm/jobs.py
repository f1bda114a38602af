"""The operators of this package applied to a folder of tables.

Every job takes the session and the folder, reads whole tables and returns its full result.
Long outputs (texts, token ids, windows) are given as digests, so that results stay small
enough to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshwork.llm import decontaminate, extraction, lines, packing, phrases, quality, scoring, simhash, substrings, token_count, urls
from meshwork.llm.vocabulary import tokenizer_json
from meshwork.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
#: Repeated sentences and lines go where a run of them has so many words.
PASSAGE_WORDS = 30
URL_RULES = (
    urls.Rule("allow", "com", "/"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
)


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the words inside benchmark passages and the items they come from."""
    docs = read_table(spark, root, "documents", "doc_id", "text")
    found = decontaminate.find_items(docs, read_table(spark, root, "benchmark", "item_id", "text"))
    hits = F.col("item_hits")
    n_hit = F.aggregate(hits["spans"], F.lit(0), lambda s, x: s + x["behind"] - x["first"]).cast("bigint")
    return found.select(
        "doc_id", hits["n_words"].alias("n_words"), n_hit.alias("n_hit"),
        F.size(hits["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(hits["items"], ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence of 4096 tokens."""
    pieces = packing.pack(read_table(spark, root, "documents", "doc_id", "text"), tokenizer_json(TOKENIZER))
    return pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page allowed or blocked by its URL."""
    pages = urls.judge_urls(read_table(spark, root, "pages", "page_id", "url"), URL_RULES)
    return pages.select("page_id", "host", "path", "rule", "verdict")


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and subword tokens of every document."""
    docs = read_table(spark, root, "documents", "doc_id", "text")
    return token_count.count_tokens(docs, tokenizer_json(TOKENIZER))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts, score and verdict of the quality rules for every document."""
    docs = read_table(spark, root, "documents", "doc_id", "text")
    labels = read_table(spark, root, "labels", "doc_id", "quality", "toxic")
    ratios, toxic = quality.log_ratios(docs, quality.trusted_ids(labels)), quality.toxic_words(docs, labels)
    return quality.with_quality(docs, ratios, toxic=toxic).select("doc_id", "quality.*")


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without passages whose lines and sentences the corpus already has."""
    return lines.dedup_lines(read_table(spark, root, "documents", "doc_id", "text"), lines.SENTENCES, PASSAGE_WORDS)


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies that it belongs to."""
    return simhash.near_copies(read_table(spark, root, "documents", "doc_id", "text"))


def repeated_substrings(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document without the 200-byte strings that occur elsewhere too."""
    cut = substrings.remove_repeated(read_table(spark, root, "documents", "doc_id", "text"))
    n_removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda s, x: s + x["length"])
    return cut.select(
        "doc_id", (F.octet_length("kept") + n_removed).cast("bigint").alias("n_bytes"),
        n_removed.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document scored by models of the corpus; a fifth of the documents is held out."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 1
    return scoring.score_texts(read_table(spark, root, "documents", "doc_id", "text"), held_out)


def strong_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of each language in the documents."""
    return phrases.mine_phrases(read_table(spark, root, "documents", "lang", "text"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, root, "pages", "page_id", "url", "html")
    text = extraction.main_text(extraction.train_on_layouts(pages))
    return pages.select("page_id", "url", text("html").alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))
