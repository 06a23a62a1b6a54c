"""Jobs on what users read: related pages and reading tips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from activity_metrics.operators import reading as R
from activity_metrics.sources import tables as T
from activity_metrics.workspace import written


def _reads(spark: SparkSession, data_dir: str) -> DataFrame:
    return written(R.read_pages(T.page_views(spark, data_dir), T.page_lookup(spark, data_dir)), "read-pages")


def related_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each page, the ten pages that share most of its readers."""
    return R.related_pages(_reads(spark, data_dir))


RELATED = """
reads AS (SELECT DISTINCT user_id, web_pageid FROM page_views
          WHERE user_id IS NOT NULL AND web_pageid IN (SELECT web_pageid FROM page_lookup)),
readers AS (SELECT web_pageid, count(*) AS n FROM reads GROUP BY web_pageid),
pairs AS (SELECT a.web_pageid AS page, b.web_pageid AS other, count(*) AS common
          FROM reads a JOIN reads b ON a.user_id = b.user_id AND a.web_pageid <> b.web_pageid
          GROUP BY 1, 2 HAVING count(*) >= 2),
scored AS (SELECT page, other, common, common / (x.n + y.n - common) AS score
           FROM pairs JOIN readers x ON x.web_pageid = page JOIN readers y ON y.web_pageid = other),
related AS (SELECT page AS web_pageid, other AS related_pageid, common AS common_readers, score,
                   CAST(row_number() OVER (PARTITION BY page ORDER BY score DESC, other) AS INTEGER) AS rank
            FROM scored)"""

RELATED_PAGES_SQL = "WITH " + RELATED + """
SELECT web_pageid, rank, related_pageid, common_readers, score FROM related WHERE rank <= 10"""


def recommended_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each user, the ten unread pages that relate most to what they have read."""
    reads = _reads(spark, data_dir)
    return R.recommended_pages(reads, written(R.related_pages(reads), "related-pages"))


RECOMMENDED_PAGES_SQL = "WITH " + RELATED + """,
candidates AS (SELECT user_id, related_pageid AS page, count(*) AS matches, max(score) AS best_score
               FROM reads JOIN related USING (web_pageid) WHERE rank <= 10 GROUP BY 1, 2),
unread AS (SELECT * FROM candidates c WHERE NOT EXISTS (
             SELECT 1 FROM reads r WHERE r.user_id = c.user_id AND r.web_pageid = c.page)),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY matches DESC, best_score DESC, page) AS INTEGER) AS rank
           FROM unread)
SELECT user_id, rank, page AS recommended_pageid, matches, best_score FROM ranked WHERE rank <= 10"""
