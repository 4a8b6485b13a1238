"""Shared prefix of the reference SQL that states what the queries return.

The SQL runs on DuckDB over views named like the delivered tables and is used
by the tests as an independent statement of each query's result.
"""

# Latest listing per match, and latest version of each event in competition 37.
COMPETITION_EVENTS_SQL = """
WITH listing AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY last_updated DESC) AS rn FROM matches
  ) WHERE rn = 1
),
ev AS (
  SELECT e.* EXCLUDE (rn), l.season_id FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC) AS rn FROM match_events
  ) e JOIN listing l USING (match_id)
  WHERE e.rn = 1 AND l.competition_id = 37
)"""
