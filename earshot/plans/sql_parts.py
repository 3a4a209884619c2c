"""Shared DuckDB SQL fragments for the reference queries kept beside each job.

The reference SQL states, in plain SQL over the raw tables, what a job
returns; the tests run it in DuckDB and compare.  These fragments spell out
the log readings the jobs share.
"""

# Unicode whitespace (Python's str.split() set) plus U+001C..U+001F, as an
# RE2 character class body.
WHITESPACE_CLASS = (
    r"\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)


def norm(expr: str) -> str:
    """DuckDB text of the track-key normalisation of ``expr``."""
    return f"trim(regexp_replace(lower({expr}), '[{WHITESPACE_CLASS}]+', ' ', 'g'), ' ')"


def not_blank(expr: str) -> str:
    return f"coalesce(regexp_matches({expr}, '[^{WHITESPACE_CLASS}]'), false)"


# Six-field log rows, empty fields kept as empty text.
LOG_ROWS = """
log_rows AS (
  SELECT line_no, f[1] AS user_id, f[2] AS played_at, f[3] AS artist_id,
         f[4] AS artist_name, f[5] AS track_id, f[6] AS track_name
  FROM (SELECT line_no, string_split(line, chr(9)) AS f FROM listen_log)
  WHERE len(f) = 6
)"""

KEYED_ROWS = f"""{LOG_ROWS},
keyed AS (
  SELECT *, coalesce({norm('artist_name')}, '') || '||' || coalesce({norm('track_name')}, '') AS track_key
  FROM log_rows
)"""

# History rows as the batch jobs read them: empty fields are NULL.
HISTORY_ROWS = f"""{KEYED_ROWS},
hist AS (
  SELECT line_no, NULLIF(user_id, '') AS user_id, NULLIF(played_at, '') AS played_at,
         NULLIF(artist_id, '') AS artist_id, NULLIF(artist_name, '') AS artist_name,
         NULLIF(track_id, '') AS track_id, NULLIF(track_name, '') AS track_name, track_key
  FROM keyed WHERE played_at < '2009-05-01'
)"""

# Rating pairs over shared tracks (at least two listeners).
RATED_PAIRS = f"""{HISTORY_ROWS},
pairs AS (
  SELECT user_id, track_key, count(*) AS plays FROM hist GROUP BY user_id, track_key
),
shared AS (
  SELECT track_key FROM pairs GROUP BY track_key HAVING count(user_id) >= 2
),
rated AS (
  SELECT p.user_id, p.track_key, p.plays, ln(1 + p.plays) AS rating
  FROM pairs p JOIN shared s ON p.track_key = s.track_key
  WHERE p.user_id IS NOT NULL AND p.track_key IS NOT NULL
)"""
