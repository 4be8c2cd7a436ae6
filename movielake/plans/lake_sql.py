"""SQL statements (DuckDB dialect) that state what the lake queries return.

They run over the raw inputs registered as views under their own names
(``title_basics``, ``title_akas``, ``title_ratings``, ``title_principals``,
``name_basics``, ``tmdb_docs``) and spell out the same rules as the Spark
plans in plain SQL, so tests can compare the two.  Each statement is a
constant named for the query it states.
"""

from __future__ import annotations

from movielake.schemas import DUMP_COLUMNS


def _typed_dump(table: str) -> str:
    """A CTE with the distinct rows of a dump, typed by the dump rules."""
    exprs = []
    for name, kind in DUMP_COLUMNS[table]:
        if kind == "text":
            expr = f"CASE WHEN {name} IN ('\\N', '') THEN NULL ELSE {name} END"
        elif kind == "int":
            expr = f"CASE WHEN regexp_full_match({name}, '[+-]?[0-9]+') THEN TRY_CAST({name} AS INTEGER) END"
        else:
            expr = f"CASE WHEN regexp_full_match({name}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({name} AS DOUBLE) END"
        exprs.append(f"{expr} AS {name}")
    return f"t_{table} AS (SELECT {', '.join(exprs)} FROM (SELECT DISTINCT * FROM {table}))"


def _json_field(name: str, kind: str, sql_type: str) -> str:
    path = f"'$.{name}'"
    if kind == "integer":
        test = f"json_type(o, {path}) IN ('BIGINT', 'UBIGINT')"
    elif kind == "number":
        test = f"json_type(o, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"
    else:
        test = f"json_type(o, {path}) = 'VARCHAR'"
    return f"CASE WHEN {test} THEN TRY_CAST(json_extract_string(o, {path}) AS {sql_type}) END AS {name}"


_DOC_FIELDS = [
    ("id", "integer", "BIGINT"),
    ("imdb_id", "string", "VARCHAR"),
    ("title", "string", "VARCHAR"),
    ("revenue", "integer", "BIGINT"),
    ("budget", "integer", "BIGINT"),
    ("overview", "string", "VARCHAR"),
    ("popularity", "number", "DOUBLE"),
    ("release_date", "string", "VARCHAR"),
    ("status", "string", "VARCHAR"),
    ("vote_average", "number", "DOUBLE"),
    ("vote_count", "integer", "BIGINT"),
    ("runtime", "integer", "INTEGER"),
]

DOCUMENT_CTES = f"""
doc_files AS (SELECT file_name, any_value(body) AS body, any_value(landed_at) AS landed_at FROM tmdb_docs GROUP BY file_name),
doc_objects AS (
  SELECT file_name, landed_at, 1 AS element, body::JSON AS o FROM doc_files WHERE json_valid(body) AND json_type(body) <> 'ARRAY'
  UNION ALL
  SELECT file_name, landed_at, CAST(i AS INTEGER) AS element, o FROM (
    SELECT file_name, landed_at, unnest(range(1, json_array_length(body)::BIGINT + 1)) AS i, unnest(json_extract(body, '$[*]')) AS o
    FROM doc_files WHERE json_valid(body) AND json_type(body) = 'ARRAY')
),
scanned AS (
  SELECT file_name, element, landed_at, {', '.join(_json_field(*f) for f in _DOC_FIELDS)},
         CASE WHEN json_type(o, '$.genres') = 'ARRAY'
              THEN list_filter(json_extract_string(o, '$.genres[*].name'), lambda x: x IS NOT NULL) END AS genre_names
  FROM doc_objects
),
tmdb AS (
  SELECT id, imdb_id, revenue, budget, overview, popularity, release_date, status, vote_average, vote_count
  FROM scanned WHERE id IS NOT NULL
)"""

DUMP_CTES = ",\n".join(_typed_dump(t) for t in DUMP_COLUMNS)

ELIGIBLE_CTE = """eligible AS (
  SELECT tconst AS imdb_title_id, titleType AS title_type, primaryTitle AS primary_title,
         originalTitle AS original_title, genres, runtimeMinutes AS runtime, isAdult AS is_adult,
         startYear AS start_year, endYear AS end_year
  FROM t_title_basics WHERE titleType = 'movie' AND isAdult = 0
)"""


def _place(year: int | None, region: str | None, prefix: str = "") -> str:
    cond = f"{prefix}region IS NOT NULL AND {prefix}start_year IS NOT NULL"
    if year is not None:
        cond += f" AND {prefix}start_year = {int(year)}"
    if region is not None:
        cond += f" AND {prefix}region = '{region}'"
    return cond


def lake_ctes(year: int | None = 2021, region: str | None = "US", keep_unknown_language: bool = False) -> str:
    """CTEs for the seven lake tables of one scope, plus the typed inputs."""
    language = "a.language = 'en'" + (" OR a.language IS NULL" if keep_unknown_language else "")
    return f"""{DUMP_CTES},
{ELIGIBLE_CTE},
{DOCUMENT_CTES},
titles AS (
  SELECT DISTINCT e.imdb_title_id, a.title, e.is_adult, a.language, a.region, e.start_year
  FROM eligible e JOIN t_title_akas a ON a.titleId = e.imdb_title_id
  WHERE ({language}) AND {_place(year, region, "")}
),
details AS (
  SELECT e.imdb_title_id, a.title, e.original_title, e.primary_title, a.isOriginalTitle AS is_original_title,
         a.ordering, e.genres, a.language, a.region, m.overview, e.start_year, e.runtime, m.release_date
  FROM eligible e JOIN t_title_akas a ON a.titleId = e.imdb_title_id
  LEFT JOIN tmdb m ON m.imdb_id = e.imdb_title_id
  WHERE {_place(year, region, "")}
),
ratings_fact AS (
  SELECT t.imdb_title_id, t.title, t.region, t.language, t.start_year,
         r.numVotes AS imdb_total_votes, r.averageRating AS imdb_avg_rating,
         m.vote_count AS tmdb_total_votes, m.vote_average AS tmdb_avg_rating
  FROM titles t LEFT JOIN t_title_ratings r ON r.tconst = t.imdb_title_id
  LEFT JOIN tmdb m ON m.imdb_id = t.imdb_title_id
),
finances_fact AS (
  SELECT t.imdb_title_id, t.title, t.language, t.region, t.start_year, m.revenue, m.budget
  FROM titles t LEFT JOIN tmdb m ON m.imdb_id = t.imdb_title_id
),
crew AS (
  SELECT tconst AS imdb_title_id, ordering, nconst AS imdb_name_id, category, job, characters
  FROM t_title_principals p WHERE EXISTS (SELECT 1 FROM titles t WHERE t.imdb_title_id = p.tconst)
),
crew_names AS (
  SELECT nconst AS imdb_name_id, primaryName AS primary_name, birthYear AS birth_year, deathYear AS death_year,
         primaryProfession AS primary_profession, knownForTitles AS known_for_titles
  FROM t_name_basics n WHERE EXISTS (SELECT 1 FROM crew c WHERE c.imdb_name_id = n.nconst)
)"""


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


_VOTED_GROUPS = """SELECT imdb_title_id, coalesce(list_sort(list(title) FILTER (WHERE title IS NOT NULL)), []::VARCHAR[]) AS title,
       imdb_total_votes, imdb_avg_rating, region, language, start_year
FROM ratings_fact {where} GROUP BY imdb_title_id, imdb_total_votes, imdb_avg_rating, region, language, start_year"""

_GROSSING_GROUPS = """SELECT imdb_title_id, coalesce(list_sort(list(title) FILTER (WHERE title IS NOT NULL)), []::VARCHAR[]) AS title,
       revenue, budget, region, language, start_year
FROM finances_fact {where} GROUP BY imdb_title_id, revenue, budget, region, language, start_year"""

_VOTED_ORDER = ("ORDER BY imdb_total_votes DESC NULLS LAST, imdb_title_id, region, language NULLS LAST, "
                "start_year, imdb_avg_rating NULLS LAST")
_GROSSING_ORDER = ("ORDER BY revenue DESC NULLS LAST, imdb_title_id, region, language NULLS LAST, "
                   "start_year, budget NULLS LAST")


def top_voted_sql(year: int | None = 2021, region: str | None = "US", keep_unknown_language: bool = False,
                  lake_year: int | None = 2021, lake_region: str | None = "US") -> str:
    where = "WHERE (language IS NULL OR language = 'en')"
    if year is not None and lake_year is None:
        where += f" AND start_year = {year}"
    if region is not None and lake_region is None:
        where += f" AND region = '{region}'"
    body = _VOTED_GROUPS.format(where=where) + "\n" + _VOTED_ORDER + " LIMIT 10"
    return _with(lake_ctes(lake_year, lake_region, keep_unknown_language), body)


def top_grossing_sql(year: int | None = 2021, region: str | None = "US",
                     lake_year: int | None = 2021, lake_region: str | None = "US") -> str:
    where = "WHERE revenue IS NOT NULL AND (language IS NULL OR language = 'en')"
    if year is not None and lake_year is None:
        where += f" AND start_year = {year}"
    if region is not None and lake_region is None:
        where += f" AND region = '{region}'"
    body = _GROSSING_GROUPS.format(where=where) + "\n" + _GROSSING_ORDER + " LIMIT 10"
    return _with(lake_ctes(lake_year, lake_region), body)


_SCOPED = lake_ctes()
_UNSCOPED = lake_ctes(None, None)

ELIGIBLE_MOVIES_SQL = _with(f"{DUMP_CTES},\n{ELIGIBLE_CTE}", "SELECT * FROM eligible")
MOVIES_TITLES_SQL = _with(_SCOPED, "SELECT * FROM titles")
TITLES_UNSCOPED_SQL = _with(_UNSCOPED, "SELECT * FROM titles")
TITLES_BY_REGION_SQL = _with(lake_ctes(None, "US"), "SELECT * FROM titles")
TITLES_BY_YEAR_SQL = _with(lake_ctes(2021, None), "SELECT * FROM titles")
TMDB_MOVIES_SQL = _with(DOCUMENT_CTES.strip(), "SELECT * FROM tmdb")
MOVIES_TITLES_DETAILS_SQL = _with(_SCOPED, "SELECT * FROM details")
DETAILS_UNSCOPED_SQL = _with(_UNSCOPED, "SELECT * FROM details")
DETAILS_BY_LANGUAGE_SQL = _with(_UNSCOPED, "SELECT * FROM details WHERE language = 'en'")
MOVIES_RATINGS_SQL = _with(_SCOPED, "SELECT * FROM ratings_fact")
MOVIES_FINANCES_SQL = _with(_SCOPED, "SELECT * FROM finances_fact")
MOVIES_PRINCIPAL_CREW_SQL = _with(_SCOPED, "SELECT * FROM crew")
MOVIES_CREW_NAMES_SQL = _with(_SCOPED, "SELECT * FROM crew_names")
TOP_VOTED_SQL = top_voted_sql()
TOP_GROSSING_SQL = top_grossing_sql()
TOP_VOTED_UNKNOWN_LANGUAGE_SQL = top_voted_sql(keep_unknown_language=True)
SCOPED_TOP_VOTED_SQL = top_voted_sql(lake_year=None, lake_region=None)
SCOPED_TOP_GROSSING_SQL = top_grossing_sql(lake_year=None, lake_region=None)
RATINGS_BY_MOVIE_SQL = _with(_UNSCOPED, _VOTED_GROUPS.format(where=""))
FINANCES_BY_MOVIE_SQL = _with(_UNSCOPED, _GROSSING_GROUPS.format(where=""))
TOP_VOTED_BY_REGION_YEAR_SQL = _with(_UNSCOPED, f"""SELECT region, start_year, CAST(rank AS INTEGER) AS rank, imdb_title_id, title,
       imdb_total_votes, imdb_avg_rating, language
FROM (SELECT *, row_number() OVER (PARTITION BY region, start_year ORDER BY imdb_total_votes DESC NULLS LAST,
             imdb_title_id, language NULLS LAST, imdb_avg_rating NULLS LAST) AS rank
      FROM ({_VOTED_GROUPS.format(where="WHERE (language IS NULL OR language = 'en')")}))
WHERE rank <= 10""")
TOP_GROSSING_BY_REGION_YEAR_SQL = _with(_UNSCOPED, f"""SELECT region, start_year, CAST(rank AS INTEGER) AS rank, imdb_title_id, title,
       revenue, budget, language
FROM (SELECT *, row_number() OVER (PARTITION BY region, start_year ORDER BY revenue DESC NULLS LAST,
             imdb_title_id, language NULLS LAST, budget NULLS LAST) AS rank
      FROM ({_GROSSING_GROUPS.format(where="WHERE revenue IS NOT NULL AND (language IS NULL OR language = 'en')")}))
WHERE rank <= 10""")
BUILD_LAKE_SQL = _with(_SCOPED, """SELECT table_name, CAST(n AS BIGINT) AS rows FROM (
  SELECT 'movies_titles' AS table_name, count(*) AS n FROM titles
  UNION ALL SELECT 'tmdb_movies', count(*) FROM tmdb
  UNION ALL SELECT 'movies_titles_details', count(*) FROM details
  UNION ALL SELECT 'movies_ratings', count(*) FROM ratings_fact
  UNION ALL SELECT 'movies_finances', count(*) FROM finances_fact
  UNION ALL SELECT 'movies_principal_crew', count(*) FROM crew
  UNION ALL SELECT 'movies_crew_names', count(*) FROM crew_names)""")
