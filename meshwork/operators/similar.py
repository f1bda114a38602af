"""Pairs of accounts with largely the same followers.

Comparing all accounts is out of the question, and so is pairing the accounts that one busy follower has in
common.  Instead each account gets a signature: under many hash functions, the smallest hash of its
followers.  Two accounts agree in one of these with a chance equal to their similarity.  Accounts that
agree in a whole band of them are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshwork.operators.skew import task_share
from meshwork.session import work_dir

# 40 bands of 3 hashes find a pair with similarity 0.5 with a chance of 0.995, and surely one with equal followers.
BANDS, BAND_HASHES = 40, 3


def signed(follows: DataFrame, sizes: DataFrame) -> DataFrame:
    """``dst, followers, h0, h1, ...``: signatures of the accounts in ``sizes(dst, followers)``.

    A signature is larger than a few followers.  With a merge join these meet in one task before it is made.
    """
    hashes = [F.min(F.xxhash64("src", F.lit(i))).alias(f"h{i}") for i in range(BANDS * BAND_HASHES)]
    return follows.join(sizes, "dst").groupBy("dst", "followers").agg(*hashes)


def similar_accounts(follows: DataFrame, least: float = 0.5, min_followers: int = 5) -> DataFrame:
    """``account_a, account_b, common, similarity`` of pairs with a similarity of ``least`` or more.

    ``follows`` has two integer columns, follower and account; repeats count once, rows with a null not at all.
    Similarity is the share of followers of either account that follow both.  Accounts with fewer than
    ``min_followers`` are left out.  Common followers and similarity are exact; a pair is missed with a
    chance of less than 1 in 200 if ``least`` is 0.5 or more.
    """
    spark, folder = follows.sparkSession, work_dir(follows.sparkSession, "similar-accounts")
    follows.toDF("src", "dst").dropna().distinct().write.parquet(f"{folder}/follows")
    follows = spark.read.parquet(f"{folder}/follows")

    sizes = follows.groupBy("dst").agg(F.count(F.lit(1)).alias("followers")).where(F.col("followers") >= min_followers)
    sizes.write.parquet(f"{folder}/sizes")
    sizes, busy = spark.read.parquet(f"{folder}/sizes"), F.col("followers") > task_share(spark, follows.count())
    # A busy account's followers stay spread over tasks; each task sends one signature of its share.
    signatures = signed(follows, sizes.where(~busy).hint("merge")).union(signed(follows, F.broadcast(sizes.where(busy))))
    band = lambda i: F.xxhash64(F.lit(i), *[f"h{n}" for n in range(i * BAND_HASHES, (i + 1) * BAND_HASHES)])
    signatures.select("dst", "followers", F.explode(F.array(*map(band, range(BANDS)))).alias("band")).write.parquet(f"{folder}/bands")
    bands = spark.read.parquet(f"{folder}/bands")

    pairs = bands.toDF("account_a", "size_a", "band").join(bands.toDF("account_b", "size_b", "band"), "band")
    # Sets of too different sizes can't be similar enough.
    fits = F.least("size_a", "size_b") >= least * F.greatest("size_a", "size_b")
    pairs = pairs.where(fits & (F.col("account_a") < F.col("account_b"))).drop("band").distinct()
    shared = pairs.join(follows.toDF("src", "account_a"), "account_a").join(follows.toDF("src", "account_b"), ["account_b", "src"])
    shared = shared.groupBy("account_a", "account_b", "size_a", "size_b").agg(F.count(F.lit(1)).alias("common"))
    similarity = (F.col("common") / (F.col("size_a") + F.col("size_b") - F.col("common"))).alias("similarity")
    return shared.select("account_a", "account_b", "common", similarity).where(F.col("similarity") >= least)
