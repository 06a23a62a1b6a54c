"""Reference SQL (DuckDB dialect) that states what the jobs compute.

The statements read the tables as views under their own names.  They are
independent statements of the rules, used by the tests to check the Spark
plans row for row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

# Views whose event_date text is an exact, real dd/MM/yyyy HH:mm time.
VALID_VIEWS = """
valid_views AS (
  SELECT * FROM (
    SELECT user_id, event_date, web_pageid, source_file, ingest_ts,
           try_strptime(event_date, '%d/%m/%Y %H:%M') AS event_ts,
           CAST(try_strptime(event_date, '%d/%m/%Y %H:%M') AS DATE) AS event_day
    FROM page_views
    WHERE regexp_full_match(event_date, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
  ) WHERE event_day IS NOT NULL
)"""

# Valid views joined to every lookup row of their page; NULL types kept.
TYPED_VIEWS = VALID_VIEWS + """,
typed_views AS (
  SELECT v.user_id, v.event_day, v.ingest_ts, l.webpage_type AS page_type
  FROM valid_views v JOIN page_lookup l ON v.web_pageid = l.web_pageid
)"""


def quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def date_literal(day: dt.date) -> str:
    return f"DATE '{day.isoformat()}'"


def age_sql(ref: dt.date, day: str = "event_day") -> str:
    return f"date_diff('day', {day}, {date_literal(ref)})"


def rf_wide_select(page_types: Sequence[str], ref: dt.date, windows: Sequence[int],
                   metrics: Sequence[str] = ("dur", "fre"), source: str = "typed_views",
                   user: str = "user_id", day: str = "event_day", ptype: str = "page_type",
                   where: str = "TRUE") -> str:
    """SELECT of the wide feature table over a typed view source."""
    cols = []
    age = age_sql(ref, day)
    for t in page_types:
        q = quote(t)
        if "dur" in metrics:
            cols.append(f"CAST(min({age}) FILTER (WHERE {ptype} = {q}) AS BIGINT) "
                        f'AS "pageview_{t}_dur"')
        if "fre" in metrics:
            for w in windows:
                cols.append(f"CAST(count(*) FILTER (WHERE {ptype} = {q} AND {age} < {w}) "
                            f'AS BIGINT) AS "pageview_{t}_fre_{w}"')
    types = ", ".join(quote(t) for t in page_types)
    return (f"SELECT {user} AS user_id, {', '.join(cols)} FROM {source} "
            f"WHERE {day} < {date_literal(ref)} AND {ptype} IN ({types}) AND ({where}) "
            f"GROUP BY {user}")


def rf_wide_sql(page_types: Sequence[str], ref: dt.date, windows: Sequence[int],
                metrics: Sequence[str] = ("dur", "fre")) -> str:
    """The wide feature table over page_views and page_lookup."""
    return "WITH " + TYPED_VIEWS + "\n" + rf_wide_select(page_types, ref, windows, metrics)


def rf_long_select(ref: dt.date, windows: Sequence[int], source: str = "typed_views",
                   where: str = "TRUE") -> str:
    age = age_sql(ref)
    cols = [f"CAST(min({age}) AS BIGINT) AS dur"]
    cols += [f"CAST(count(*) FILTER (WHERE {age} < {w}) AS BIGINT) AS fre_{w}" for w in windows]
    return (f"SELECT user_id, page_type, {', '.join(cols)} FROM {source} "
            f"WHERE event_day < {date_literal(ref)} AND page_type IS NOT NULL AND ({where}) "
            f"GROUP BY user_id, page_type")
