"""One standard spelling for every way in which a team's name is written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# White space as Unicode defines it, at either end of a name.
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def team_name_map(raw_matches: DataFrame, raw_standings: DataFrame, raw_scorers: DataFrame) -> DataFrame:
    """(spelling, standard_name, uses) for every spelling in the stored tables.

    Spellings that differ only in outer white space and case name one team. Its
    standard name is the trimmed spelling in most use, ties going to the first
    by code point. Names are counted first, so only spellings are shuffled.
    """
    both = raw_matches.select(F.explode(F.array("home_team", "away_team")).alias("spelling"))
    names = both.unionAll(raw_standings.select("team")).unionAll(raw_scorers.select("team"))
    trimmed = F.regexp_replace("spelling", _OUTER_SPACE, "")
    spellings = (
        names.where("spelling is not null")
        .groupBy("spelling")
        .agg(F.count("*").alias("uses"))
        .withColumns({"trimmed": trimmed, "team": F.upper(trimmed)})
        .checkpoint()
    )
    standard = (
        spellings.groupBy("team", "trimmed")
        .agg(F.sum("uses").alias("uses"))
        .groupBy("team")
        .agg(F.min_by("trimmed", F.struct(-F.col("uses"), "trimmed")).alias("standard_name"))
    )
    return spellings.join(standard, "team").select("spelling", "standard_name", "uses")


_WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"

# DuckDB reference SQL over the raw tables, registered under their own names.
TEAM_NAME_MAP_SQL = f"""
WITH names AS (
    SELECT home_team AS spelling FROM raw_matches UNION ALL SELECT away_team FROM raw_matches
    UNION ALL SELECT team FROM raw_standings UNION ALL SELECT team FROM raw_scorers
),
s AS (
    SELECT spelling, trim(spelling, '{_WHITE_SPACE}') AS trimmed, count(*) AS uses
    FROM names WHERE spelling IS NOT NULL GROUP BY ALL
),
t AS (SELECT trimmed, sum(uses) AS uses FROM s GROUP BY trimmed)
SELECT spelling, uses,
       (SELECT t.trimmed FROM t WHERE upper(t.trimmed) = upper(s.trimmed)
        ORDER BY t.uses DESC, t.trimmed LIMIT 1) AS standard_name
FROM s
"""
