"""SQL statements (DuckDB dialect) that state what the analytics, checks and scans return.

Like :mod:`movielake.plans.lake_sql` they run over the raw inputs registered
under their own names and spell out each query's rules in plain SQL.
"""

from __future__ import annotations

from movielake.plans.lake_sql import DOCUMENT_CTES, DUMP_CTES, ELIGIBLE_CTE, _with, lake_ctes
from movielake.schemas import DUMP_COLUMNS, DUMP_KEYS

_BASE = f"{DUMP_CTES},\n{ELIGIBLE_CTE}"
_BASE_DOCS = f"{_BASE},\n{DOCUMENT_CTES.strip()}"

BEST_RATING_CTE = """best_rating AS (
  SELECT tconst, arg_max(numVotes, (numVotes, averageRating)) AS numVotes,
         arg_max(averageRating, (numVotes, averageRating)) AS averageRating
  FROM t_title_ratings WHERE numVotes IS NOT NULL AND averageRating IS NOT NULL GROUP BY tconst
)"""

LATEST_DOCS_CTE = """latest_docs AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, file_name DESC, element ASC) AS _rn
    FROM scanned WHERE id IS NOT NULL) WHERE _rn = 1
)"""

MOVIE_CREDITS_CTE = """movie_credits AS (
  SELECT p.*, e.start_year FROM t_title_principals p JOIN eligible e ON e.imdb_title_id = p.tconst
)"""


def _split(expr: str) -> str:
    return f"list_filter(list_transform(string_split({expr}, ','), lambda x: trim(x)), lambda x: x <> '')"


GENRE_YEAR_SUMMARY_SQL = _with(f"{_BASE},\n{BEST_RATING_CTE}", f"""
SELECT genre, start_year, count(*) AS movies, count(r.averageRating) AS rated, avg(r.averageRating) AS mean_rating,
       CAST(coalesce(sum(r.numVotes), 0) AS BIGINT) AS total_votes
FROM (SELECT imdb_title_id, start_year, unnest(CASE WHEN g IS NULL OR len(g) = 0 THEN [NULL] ELSE g END) AS genre
      FROM (SELECT imdb_title_id, start_year, list_distinct({_split('genres')}) AS g FROM eligible
            WHERE start_year IS NOT NULL)) m
LEFT JOIN best_rating r ON r.tconst = m.imdb_title_id
GROUP BY genre, start_year""")

RATINGS_COVERAGE_BY_YEAR_SQL = _with(f"{_BASE},\n{BEST_RATING_CTE}", """
SELECT start_year, count(*) AS movies, count(r.averageRating) AS rated,
       CAST(count(r.averageRating) AS DOUBLE) / count(*) AS share
FROM eligible e LEFT JOIN best_rating r ON r.tconst = e.imdb_title_id GROUP BY start_year""")

TOP_RATED_MIN_VOTES_SQL = _with(f"{lake_ctes()},\n{BEST_RATING_CTE}", """
SELECT CAST(row_number() OVER (ORDER BY r.averageRating DESC, r.numVotes DESC, m.imdb_title_id) AS INTEGER) AS rank,
       m.imdb_title_id,
       (SELECT coalesce(list_sort(list(DISTINCT title) FILTER (WHERE title IS NOT NULL)), []::VARCHAR[])
        FROM titles t WHERE t.imdb_title_id = m.imdb_title_id) AS titles,
       r.averageRating AS imdb_avg_rating, r.numVotes AS imdb_total_votes
FROM (SELECT DISTINCT imdb_title_id FROM titles) m JOIN best_rating r ON r.tconst = m.imdb_title_id
WHERE r.numVotes >= 1000
ORDER BY rank LIMIT 10""")

REGION_LANGUAGE_COUNTS_SQL = _with(_BASE, """
SELECT region, language, count(*) AS akas, count(DISTINCT titleId) AS movies FROM (
  SELECT titleId, nullif(translate(trim(region), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS region,
         nullif(translate(trim(language), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS language
  FROM (SELECT DISTINCT titleId, ordering, region, language FROM t_title_akas) a
  WHERE EXISTS (SELECT 1 FROM eligible e WHERE e.imdb_title_id = a.titleId))
GROUP BY region, language""")

KNOWN_FOR_MOVIES_SQL = _with(_BASE, f"""
SELECT DISTINCT k.imdb_name_id, e.imdb_title_id, e.primary_title, e.start_year
FROM (SELECT nconst AS imdb_name_id, unnest({_split('knownForTitles')}) AS id FROM t_name_basics) k
JOIN eligible e ON e.imdb_title_id = k.id""")

RELEASE_YEAR_CHECK_SQL = _with(_BASE_DOCS, """
SELECT DISTINCT e.imdb_title_id, m.id AS tmdb_id, e.start_year, CAST(substr(m.release_date, 1, 4) AS INTEGER) AS release_year,
       CAST(substr(m.release_date, 1, 4) AS INTEGER) - e.start_year AS diff
FROM eligible e JOIN tmdb m ON m.imdb_id = e.imdb_title_id
WHERE e.start_year IS NOT NULL AND regexp_full_match(m.release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_strptime(m.release_date, '%Y-%m-%d') IS NOT NULL
  AND CAST(substr(m.release_date, 1, 4) AS INTEGER) <> e.start_year""")

RETURN_ON_BUDGET_SQL = _with(f"{_BASE_DOCS},\n{LATEST_DOCS_CTE}", """
SELECT e.imdb_title_id, d.id AS tmdb_id, e.start_year, d.revenue, d.budget,
       CAST(d.revenue AS DOUBLE) / CAST(d.budget AS DOUBLE) AS roi, d.revenue - d.budget AS profit
FROM eligible e JOIN latest_docs d ON d.imdb_id = e.imdb_title_id WHERE d.revenue > 0 AND d.budget > 0""")

RATING_SOURCE_GAP_SQL = _with(f"{_BASE_DOCS},\n{LATEST_DOCS_CTE},\n{BEST_RATING_CTE}", """
SELECT e.imdb_title_id, r.averageRating AS imdb_avg_rating, avg(d.vote_average) AS tmdb_avg_rating,
       count(*) AS tmdb_docs, r.averageRating - avg(d.vote_average) AS gap
FROM eligible e JOIN best_rating r ON r.tconst = e.imdb_title_id
JOIN latest_docs d ON d.imdb_id = e.imdb_title_id AND d.vote_count > 0
GROUP BY e.imdb_title_id, r.averageRating""")

MOST_CREDITED_PEOPLE_SQL = _with(_BASE, """
SELECT CAST(row_number() OVER (ORDER BY titles DESC, credits DESC, nconst) AS INTEGER) AS rank, c.nconst AS imdb_name_id,
       n.primaryName AS primary_name, titles, credits
FROM (SELECT nconst, count(DISTINCT tconst) AS titles, count(*) AS credits FROM t_title_principals GROUP BY nconst) c
LEFT JOIN (SELECT DISTINCT nconst, primaryName FROM t_name_basics) n USING (nconst)
ORDER BY rank LIMIT 100""")

PERSON_FILMOGRAPHY_SQL = _with(f"{_BASE},\n{MOVIE_CREDITS_CTE}", """
SELECT nconst AS imdb_name_id, category, count(DISTINCT tconst) AS movies, min(start_year) AS first_year,
       max(start_year) AS last_year
FROM movie_credits GROUP BY nconst, category""")

PROFESSION_COUNTS_SQL = _with(_BASE, f"""
SELECT profession, count(DISTINCT nconst) AS people
FROM (SELECT nconst, unnest({_split('primaryProfession')}) AS profession FROM t_name_basics) GROUP BY profession""")

CREDITS_BY_CATEGORY_YEAR_SQL = _with(f"{_BASE},\n{MOVIE_CREDITS_CTE}", """
SELECT category, start_year, count(*) AS credits, count(DISTINCT tconst) AS movies, count(DISTINCT nconst) AS people
FROM movie_credits GROUP BY category, start_year""")

CAST_SIZE_BY_MOVIE_SQL = _with(f"{_BASE},\n{MOVIE_CREDITS_CTE}", """
SELECT e.imdb_title_id, coalesce(c.credits, 0) AS credits, coalesce(c.people, 0) AS people,
       coalesce(c."cast", 0) AS "cast", coalesce(c.directors, 0) AS directors
FROM eligible e LEFT JOIN (
  SELECT tconst, count(*) AS credits, count(DISTINCT nconst) AS people,
         count(DISTINCT CASE WHEN category IN ('actor', 'actress', 'self') THEN nconst END) AS "cast",
         count(DISTINCT CASE WHEN category = 'director' THEN nconst END) AS directors
  FROM movie_credits GROUP BY tconst) c ON c.tconst = e.imdb_title_id""")

CHARACTER_NAMES_SQL = _with(_BASE, """
SELECT tconst, ordering, nconst, CAST(i AS INTEGER) AS position, "character" FROM (
  SELECT tconst, ordering, nconst, unnest(range(1, len(names) + 1)) AS i, unnest(names) AS "character" FROM (
    SELECT tconst, ordering, nconst, json_extract_string(characters, '$[*]') AS names
    FROM t_title_principals
    WHERE json_valid(characters) AND json_type(characters) = 'ARRAY'
      AND json_array_length(characters) > 0
      AND list_bool_and(list_transform(json_extract(characters, '$[*]'), lambda x: json_type(x) = 'VARCHAR'))))""")

ORPHAN_CREDITS_SQL = _with(_BASE, """
SELECT tconst, ordering, nconst, category FROM t_title_principals p
WHERE NOT EXISTS (SELECT 1 FROM t_name_basics n WHERE n.nconst = p.nconst)""")


def _scan_sql(table: str) -> str:
    return _with(DUMP_CTES, f"SELECT * FROM t_{table}")


SCAN_TITLE_BASICS_SQL = _scan_sql("title_basics")
SCAN_TITLE_AKAS_SQL = _scan_sql("title_akas")
SCAN_TITLE_RATINGS_SQL = _scan_sql("title_ratings")
SCAN_TITLE_PRINCIPALS_SQL = _scan_sql("title_principals")
SCAN_NAME_BASICS_SQL = _scan_sql("name_basics")

SCAN_TMDB_JSON_SQL = _with(DOCUMENT_CTES.strip(), """
SELECT file_name, element, landed_at, id, imdb_id, title, revenue, budget, overview, popularity, release_date,
       status, vote_average, vote_count, runtime, genre_names
FROM scanned WHERE id IS NOT NULL""")

_TYPE_CHECKS = {
    "integer": "IN ('BIGINT', 'UBIGINT')",
    "number": "IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')",
    "string": "= 'VARCHAR'",
}
_CHECKED = [
    ("imdb_id", "string"), ("title", "string"), ("revenue", "integer"), ("budget", "integer"),
    ("overview", "string"), ("popularity", "number"), ("release_date", "string"), ("status", "string"),
    ("vote_average", "number"), ("vote_count", "integer"), ("runtime", "integer"),
]

TMDB_QUARANTINE_SQL = _with(DOCUMENT_CTES.strip(), "\nUNION ALL\n".join(
    ["SELECT file_name, 0 AS element, 'unparsable' AS reason, CAST(NULL AS VARCHAR) AS field FROM doc_files "
     "WHERE NOT json_valid(body)",
     "SELECT file_name, element, 'no_id', CAST(NULL AS VARCHAR) FROM doc_objects "
     "WHERE coalesce(json_type(o, '$.id') NOT IN ('BIGINT', 'UBIGINT'), true)"]
    + [f"SELECT file_name, element, 'mistyped', '{f}' FROM doc_objects WHERE json_type(o, '$.{f}') <> 'NULL' "
       f"AND NOT (json_type(o, '$.{f}') {_TYPE_CHECKS[k]})" for f, k in _CHECKED]))

TMDB_LATEST_DOCUMENTS_SQL = _with(f"{DOCUMENT_CTES.strip()},\n{LATEST_DOCS_CTE}", """
SELECT id, imdb_id, revenue, budget, overview, popularity, release_date, status, vote_average, vote_count,
       file_name, landed_at FROM latest_docs""")

TMDB_DUPLICATE_TITLES_SQL = _with(DOCUMENT_CTES.strip(), """
SELECT imdb_id, count(DISTINCT id) AS ids, list_sort(list(DISTINCT id)) AS tmdb_ids, count(DISTINCT file_name) AS documents
FROM scanned WHERE id IS NOT NULL AND imdb_id IS NOT NULL AND imdb_id <> ''
GROUP BY imdb_id HAVING count(DISTINCT id) >= 2""")

UNMATCHED_TMDB_DOCS_SQL = _with(f"{DUMP_CTES},\n{DOCUMENT_CTES.strip()}", """
SELECT file_name, element, id, imdb_id, CASE WHEN imdb_id IS NULL OR imdb_id = '' THEN 'missing' ELSE 'unknown' END AS reason
FROM scanned s WHERE id IS NOT NULL AND (imdb_id IS NULL OR imdb_id = ''
  OR NOT EXISTS (SELECT 1 FROM t_title_basics b WHERE b.tconst = s.imdb_id))""")

JSON_FIELD_PROFILE_SQL = _with(DOCUMENT_CTES.strip(), """
SELECT field, json_type, count(*) AS objects FROM (
  SELECT k AS field,
         CASE json_type(o, '$."' || k || '"') WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean'
           WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
           WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'HUGEINT' THEN 'integer'
           ELSE 'number' END AS json_type
  FROM (SELECT o, unnest(json_keys(o)) AS k FROM doc_objects WHERE json_type(o) = 'OBJECT'))
GROUP BY field, json_type""")


def _missing(c: str) -> str:
    return f"CAST(sum(CASE WHEN {c} IN ('\\N', '') THEN 1 ELSE 0 END) AS BIGINT)"


def _malformed(c: str, kind: str) -> str:
    if kind == "text":
        return "CAST(0 AS BIGINT)"
    if kind == "int":
        ok = f"regexp_full_match({c}, '[+-]?[0-9]+') AND TRY_CAST({c} AS INTEGER) IS NOT NULL"
    else:
        ok = f"regexp_full_match({c}, '[+-]?[0-9]+(\\.[0-9]+)?') AND TRY_CAST({c} AS DOUBLE) IS NOT NULL"
    return f"CAST(sum(CASE WHEN {c} NOT IN ('\\N', '') AND NOT ({ok}) THEN 1 ELSE 0 END) AS BIGINT)"


def _validation(table: str) -> str:
    parts = []
    for c, kind in DUMP_COLUMNS[table]:
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
            f"{_missing(c)} AS missing, {_malformed(c, kind)} AS malformed, "
            f"CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT) AS repeated "
            f"FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


SOURCE_VALIDATION_REPORT_SQL = "\nUNION ALL\n".join(_validation(t) for t in DUMP_COLUMNS)

SOURCE_KEY_CONFLICTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, concat_ws('|', {', '.join(DUMP_KEYS[t])}) AS key_value, CAST(count(*) AS BIGINT) AS versions "
    f"FROM (SELECT DISTINCT * FROM {t}) GROUP BY {', '.join(DUMP_KEYS[t])} HAVING count(*) >= 2"
    for t in DUMP_COLUMNS
)

YEAR_PARTITION_RELOAD_SQL = _with(lake_ctes(None, "US"), "SELECT * FROM titles WHERE start_year IN (2020, 2021)")

QUALITY_NON_EMPTY_SQL = _with(lake_ctes(), """SELECT table_name, n > 0 AS has_rows FROM (
  SELECT 'movies_titles' AS table_name, count(*) AS n FROM titles
  UNION ALL SELECT 'tmdb_movies', count(*) FROM tmdb
  UNION ALL SELECT 'movies_titles_details', count(*) FROM details
  UNION ALL SELECT 'movies_ratings', count(*) FROM ratings_fact
  UNION ALL SELECT 'movies_finances', count(*) FROM finances_fact
  UNION ALL SELECT 'movies_principal_crew', count(*) FROM crew
  UNION ALL SELECT 'movies_crew_names', count(*) FROM crew_names)""")


# --- rating feed -----------------------------------------------------------------------------------

FEED_CTES = """readings AS (SELECT DISTINCT * FROM rating_updates),
on_time AS (SELECT * FROM readings WHERE landed_at <= observed_at + INTERVAL 48 HOURS),
feed_state AS (
  SELECT tconst, arg_max(numVotes, (observed_at, update_id)) AS num_votes,
         arg_max(averageRating, (observed_at, update_id)) FILTER (WHERE averageRating IS NOT NULL) AS avg_rating,
         max(observed_at) AS as_of, count(*) AS readings
  FROM readings GROUP BY tconst
),
daily AS (
  SELECT tconst, CAST(observed_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS readings,
         arg_max(numVotes, (observed_at, update_id)) AS end_votes
  FROM on_time GROUP BY tconst, CAST(observed_at AT TIME ZONE 'UTC' AS DATE)
),
daily_gain AS (
  SELECT tconst, day, readings, end_votes, end_votes - lag(end_votes) OVER (PARTITION BY tconst ORDER BY day) AS gain
  FROM daily
)"""

_DUMP_BASE_CTE = """dump_base AS (
  SELECT tconst, arg_max(numVotes, (numVotes, averageRating)) AS numVotes,
         arg_max(averageRating, (numVotes, averageRating)) AS averageRating
  FROM t_title_ratings GROUP BY tconst
),
ratings_table AS (
  SELECT coalesce(d.tconst, f.tconst) AS tconst,
         CASE WHEN f.tconst IS NOT NULL THEN f.num_votes ELSE CAST(d.numVotes AS BIGINT) END AS num_votes,
         coalesce(f.avg_rating, d.averageRating) AS avg_rating,
         CASE WHEN f.tconst IS NOT NULL THEN 'feed' ELSE 'dump' END AS source,
         f.as_of
  FROM dump_base d FULL OUTER JOIN feed_state f ON f.tconst = d.tconst
)"""

RATINGS_STREAM_LATEST_SQL = _with(FEED_CTES, "SELECT tconst, num_votes, avg_rating, as_of, readings FROM feed_state")

DAILY_VOTE_GAIN_SQL = _with(FEED_CTES, "SELECT * FROM daily_gain")

READINGS_PER_HOUR_SQL = _with(FEED_CTES, """
SELECT date_trunc('hour', observed_at) AS window_start, count(*) AS readings, count(DISTINCT tconst) AS titles,
       max(numVotes) AS max_votes
FROM on_time GROUP BY date_trunc('hour', observed_at)""")

LATE_READINGS_SQL = _with(FEED_CTES, """
SELECT update_id, tconst, observed_at, landed_at,
       CAST(floor((epoch_us(landed_at) - epoch_us(observed_at)) / 1000000) AS BIGINT) AS lateness_seconds
FROM readings WHERE landed_at > observed_at + INTERVAL 48 HOURS""")

VOTE_SURGES_SQL = _with(f"""{FEED_CTES},
counted AS (
  SELECT tconst, observed_at AS seen, arg_max(numVotes, update_id) AS votes FROM on_time GROUP BY ALL),
judged AS (
  SELECT c.tconst, c.seen, c.votes - w.votes AS gain,
         coalesce(c.votes - w.votes >= 100 AND c.votes - w.votes > w.votes - p.votes
                  AND w.seen > c.seen - INTERVAL 14 DAYS, false) AS surges
  FROM counted c
  ASOF LEFT JOIN counted w ON w.tconst = c.tconst AND w.seen <= c.seen - INTERVAL 7 DAYS
  ASOF LEFT JOIN counted p ON p.tconst = c.tconst AND p.seen <= c.seen - INTERVAL 35 DAYS),
runs AS (
  SELECT *, count(*) FILTER (NOT surges) OVER (PARTITION BY tconst ORDER BY seen) AS calm FROM judged)""", """
SELECT tconst, min(seen) AS started_at, max(seen) AS ended_at, count(*) AS readings, max(gain) AS peak_gain
FROM runs WHERE surges GROUP BY tconst, calm""")

TRENDING_TITLES_DAILY_SQL = _with(f"{DUMP_CTES},\n{FEED_CTES}", """
SELECT day, CAST(rank AS INTEGER) AS rank, tconst, gain, b.primaryTitle AS primary_title FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY gain DESC, tconst) AS rank
  FROM daily_gain WHERE gain IS NOT NULL) g
LEFT JOIN (SELECT DISTINCT tconst AS id, primaryTitle FROM t_title_basics) b ON b.id = g.tconst
WHERE rank <= 10""")

RATINGS_LATEST_UPSERT_SQL = _with(f"{DUMP_CTES},\n{FEED_CTES},\n{_DUMP_BASE_CTE}", "SELECT * FROM ratings_table")

RATING_HISTORY_SCD2_SQL = _with(FEED_CTES, """
SELECT tconst, observed_at AS valid_from, averageRating AS avg_rating, numVotes AS num_votes,
       lead(observed_at) OVER (PARTITION BY tconst ORDER BY observed_at) AS valid_to,
       lead(observed_at) OVER (PARTITION BY tconst ORDER BY observed_at) IS NULL AS is_current
FROM (
  SELECT *, lag(averageRating) OVER w AS prev_rating, lag(numVotes) OVER w AS prev_votes,
         row_number() OVER w AS n
  FROM (SELECT tconst, observed_at, arg_max(averageRating, update_id) AS averageRating,
               arg_max(numVotes, update_id) AS numVotes
        FROM readings WHERE averageRating IS NOT NULL GROUP BY tconst, observed_at)
  WINDOW w AS (PARTITION BY tconst ORDER BY observed_at))
WHERE n = 1 OR prev_rating <> averageRating OR prev_votes <> numVotes""")

MOVIES_RATINGS_REFRESH_SQL = _with(f"{lake_ctes()},\n{FEED_CTES},\n{_DUMP_BASE_CTE}", """
SELECT t.imdb_title_id, t.title, t.region, t.language, t.start_year, r.num_votes AS imdb_total_votes,
       r.avg_rating AS imdb_avg_rating, m.vote_count AS tmdb_total_votes, m.vote_average AS tmdb_avg_rating
FROM titles t LEFT JOIN ratings_table r ON r.tconst = t.imdb_title_id
LEFT JOIN tmdb m ON m.imdb_id = t.imdb_title_id""")

TMDB_INCREMENTAL_INGEST_SQL = _with(DOCUMENT_CTES.strip(), """
SELECT file_name, id, imdb_id, revenue, budget, overview, popularity, release_date, status, vote_average, vote_count
FROM scanned WHERE id IS NOT NULL""")

BOX_OFFICE_BY_YEAR_SQL = _with(f"{_BASE_DOCS},\n{LATEST_DOCS_CTE}", """
SELECT e.start_year, count(*) AS movies, count(r.revenue) AS with_revenue,
       CAST(sum(r.revenue) AS BIGINT) AS total_revenue, avg(r.revenue) AS mean_revenue
FROM eligible e LEFT JOIN (
  SELECT imdb_id, max(revenue) AS revenue FROM latest_docs WHERE revenue > 0 GROUP BY imdb_id) r
  ON r.imdb_id = e.imdb_title_id
GROUP BY e.start_year""")


RELATED_MOVIES_SQL = _with(f"{_BASE},\n{MOVIE_CREDITS_CTE}", """, casts AS (SELECT DISTINCT tconst, nconst FROM movie_credits WHERE nconst IS NOT NULL),
pairs AS (SELECT a.tconst AS imdb_title_id, b.tconst AS related_id, count(*) AS shared
          FROM casts a JOIN casts b ON a.nconst = b.nconst AND a.tconst <> b.tconst GROUP BY ALL)
SELECT imdb_title_id, CAST(row_number() OVER (PARTITION BY imdb_title_id ORDER BY shared DESC, related_id) AS INTEGER) AS rank, related_id, shared
FROM pairs QUALIFY rank <= 10""")

RATINGS_FACT_HISTORY_SQL = _with(f"""{lake_ctes()},
all_readings AS (
  SELECT DISTINCT update_id, tconst, averageRating, numVotes, observed_at, 0 AS live FROM rating_archive UNION ALL
  SELECT DISTINCT update_id, tconst, averageRating, numVotes, observed_at, 1 AS live FROM rating_updates),
last_year AS (SELECT year(max(observed_at)) AS y FROM all_readings),
fact_years AS (
  SELECT *, unnest(range(start_year, greatest(start_year, (SELECT y FROM last_year)) + 1)) AS year
  FROM (SELECT *, row_number() OVER () AS n FROM ratings_fact)),
standing AS (
  SELECT f.n, f.year, max((r.observed_at, r.live, r.update_id, r.numVotes, r.averageRating)) AS best
  FROM fact_years f JOIN all_readings r ON r.tconst = f.imdb_title_id AND r.averageRating IS NOT NULL
   AND r.observed_at <= make_timestamp(f.year, 1, 1, 0, 0, 0) GROUP BY ALL)""", """
SELECT f.imdb_title_id, f.title, f.region, f.language, f.start_year, f.imdb_total_votes, f.imdb_avg_rating, f.tmdb_total_votes,
       f.tmdb_avg_rating, CAST(f.year AS INTEGER) AS year, s.best[4] AS votes_then, s.best[5] AS rating_then,
       s.best[4] - p.best[4] AS votes_gained
FROM fact_years f LEFT JOIN standing s ON s.n = f.n AND s.year = f.year
LEFT JOIN standing p ON p.n = f.n AND p.year = f.year - 1 AND f.year > f.start_year""")

MOVIE_PROFILES_SQL = _with(f"{_BASE_DOCS},\n{LATEST_DOCS_CTE},\n{BEST_RATING_CTE}", """, titles AS (
  SELECT titleId, list({'ordering': ordering, 'title': title, 'region': region, 'language': language}
                       ORDER BY ordering NULLS LAST, title NULLS LAST, region NULLS LAST, language NULLS LAST) AS titles
  FROM t_title_akas GROUP BY titleId),
people AS (SELECT DISTINCT nconst, primaryName FROM t_name_basics),
credits AS (
  SELECT tconst, list({'ordering': ordering, 'imdb_name_id': nconst, 'primary_name': primaryName, 'category': category, 'job': job, 'characters': characters}
                      ORDER BY ordering NULLS LAST, nconst NULLS LAST, primaryName NULLS LAST, category NULLS LAST, job NULLS LAST, characters NULLS LAST) AS credits
  FROM t_title_principals LEFT JOIN people USING (nconst) GROUP BY tconst),
documents AS (
  SELECT * FROM latest_docs QUALIFY row_number() OVER (PARTITION BY imdb_id ORDER BY landed_at DESC, file_name DESC, id) = 1)
SELECT e.imdb_title_id, e.primary_title, e.original_title, e.start_year, e.runtime,
       coalesce(list_filter(list_transform(string_split(e.genres, ','), lambda x: trim(x)), lambda x: x <> ''), []) AS genres,
       r.averageRating AS imdb_avg_rating, r.numVotes AS imdb_total_votes, d.id AS tmdb_id, d.overview, d.release_date, d.revenue, d.budget,
       coalesce(t.titles, []) AS titles, coalesce(c.credits, []) AS credits
FROM eligible e LEFT JOIN best_rating r ON r.tconst = e.imdb_title_id LEFT JOIN documents d ON d.imdb_id = e.imdb_title_id
LEFT JOIN titles t ON t.titleId = e.imdb_title_id LEFT JOIN credits c ON c.tconst = e.imdb_title_id""")


ANNUAL_AWARDS_SQL = _with(f"""{lake_ctes(year=None)},
all_readings AS (
  SELECT tconst, observed_at, 0 AS live, update_id, numVotes, averageRating FROM rating_archive UNION
  SELECT tconst, observed_at, 1 AS live, update_id, numVotes, averageRating FROM rating_updates),
results AS (
  SELECT m.start_year, m.imdb_title_id, arg_max({{'votes': r.numVotes, 'rating': r.averageRating}}, (r.observed_at, r.live, r.update_id)) AS best
  FROM (SELECT DISTINCT imdb_title_id, start_year FROM titles) m JOIN all_readings r ON r.tconst = m.imdb_title_id
  WHERE r.observed_at <= make_timestamp(m.start_year + 1, 1, 1, 0, 0, 0) GROUP BY ALL),
winners AS (
  SELECT start_year, CAST(row_number() OVER (PARTITION BY start_year ORDER BY best.votes DESC, imdb_title_id) AS INTEGER) AS rank,
         imdb_title_id, best.votes AS votes, best.rating AS rating FROM results QUALIFY rank <= 10),
names AS (SELECT DISTINCT nconst, primaryName FROM t_name_basics),
crew_of AS (
  SELECT tconst, list({{'category': category, 'imdb_name_id': nconst, 'primary_name': primaryName}} ORDER BY category NULLS LAST, nconst) AS people
  FROM (SELECT DISTINCT tconst, category, nconst FROM t_title_principals WHERE nconst IS NOT NULL) LEFT JOIN names USING (nconst) GROUP BY tconst)""", """
SELECT w.start_year, w.rank, w.imdb_title_id,
       coalesce((SELECT list_sort(list(DISTINCT t.title)) FROM titles t WHERE t.imdb_title_id = w.imdb_title_id AND t.title IS NOT NULL), []) AS titles,
       w.votes, w.rating, coalesce(c.people, []) AS people
FROM winners w LEFT JOIN crew_of c ON c.tconst = w.imdb_title_id""")
