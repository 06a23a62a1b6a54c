"""Pages related by their readers, and reading tips made from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from activity_metrics.operators.views import partitions_for

# Read pages whose candidates one task ranks.
READS_PER_PARTITION = 100_000
# Pages of one user that are paired with all the user's pages in one piece of work.
PAGES_PER_BLOCK = 256


def read_pages(page_views: DataFrame, lookup: DataFrame) -> DataFrame:
    """``user_id, web_pageid``: each known page that a user has read, once."""
    known = lookup.select("web_pageid").distinct()
    return (page_views.where(F.col("user_id").isNotNull()).select("user_id", "web_pageid")
            .join(known, "web_pageid", "left_semi").distinct().select("user_id", "web_pageid"))


def common_readers(reads: DataFrame, pages_per_block: int = PAGES_PER_BLOCK) -> DataFrame:
    """``page, other, common_readers`` for pages with a common reader, ``page`` the smaller.

    A user's pages are dealt into blocks, and each block is paired with all the
    user's pages on its own.  A crawler that reads every page is thus spread over
    many tasks, and pairs are summed up where they arise.
    """
    pages = F.count("*").over(Window.partitionBy("user_id"))
    dealt = (reads.withColumn("pages", pages).where("pages > 1")
             .withColumn("blocks", F.expr(f"1 + pages div {int(pages_per_block)}")))
    in_block = dealt.select("user_id", F.col("web_pageid").alias("other"),
                            F.pmod(F.xxhash64("web_pageid"), "blocks").alias("block"))
    in_all = dealt.select("user_id", F.col("web_pageid").alias("page"),
                          F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    return (in_all.join(in_block, ["user_id", "block"]).where("page < other")
            .groupBy("page", "other").agg(F.count("*").alias("common_readers")))


def related_pages(reads: DataFrame, least_common: int = 2, per_page: int = 10) -> DataFrame:
    """The pages that share most readers with each page, by share of common readers.

    The score is the number of common readers over the readers of either page.
    Equal scores are ordered by page id.
    """
    readers = reads.groupBy("web_pageid").agg(F.count("*").alias("readers"))
    pairs = common_readers(reads).where(F.col("common_readers") >= least_common)
    for side in ("page", "other"):
        pairs = pairs.join(readers.select(F.col("web_pageid").alias(side), F.col("readers").alias(f"{side}_readers")), side)
    score = F.col("common_readers") / (F.col("page_readers") + F.col("other_readers") - F.col("common_readers"))
    both = F.explode(F.array(F.struct(F.col("page").alias("web_pageid"), F.col("other").alias("related_pageid")),
                             F.struct(F.col("other").alias("web_pageid"), F.col("page").alias("related_pageid"))))
    rows = (pairs.select(both.alias("pair"), "common_readers", score.alias("score"))
            .select("pair.web_pageid", "pair.related_pageid", "common_readers", "score"))
    rank = F.row_number().over(Window.partitionBy("web_pageid").orderBy(F.desc("score"), "related_pageid"))
    return (rows.withColumn("rank", rank).where(F.col("rank") <= per_page)
            .select("web_pageid", "rank", "related_pageid", "common_readers", "score"))


def recommended_pages(reads: DataFrame, related: DataFrame, per_user: int = 10) -> DataFrame:
    """Unread pages that relate to most of a user's read pages, best first.

    Read pages enter the same aggregate as the candidates, which removes them
    without another join.  Users are dealt out before their pages bring in ten
    times as many candidates, so that only read pages are moved.
    """
    tip = lambda page, score: F.struct(F.col(page).alias("page"), score.alias("score"))
    tips = related.groupBy("web_pageid").agg(F.collect_list(tip("related_pageid", F.col("score"))).alias("tips"))
    itself = F.array(tip("web_pageid", F.lit(None).cast("double")))
    candidates = (reads.repartition(partitions_for(reads, READS_PER_PARTITION), "user_id").join(tips, "web_pageid", "left")
                  .select("user_id", F.explode(F.when(F.col("tips").isNull(), itself).otherwise(F.concat(itself, "tips"))).alias("tip"))
                  .select("user_id", "tip.page", "tip.score").groupBy("user_id", "page")
                  .agg(F.count("score").alias("matches"), F.max("score").alias("best_score"), F.count_if(F.col("score").isNull()).alias("read"))
                  .where("read = 0"))
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("matches"), F.desc("best_score"), "page"))
    return (candidates.withColumn("rank", rank).where(F.col("rank") <= per_user)
            .select("user_id", "rank", F.col("page").alias("recommended_pageid"), "matches", "best_score"))
