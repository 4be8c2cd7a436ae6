"""Subtotals of movies are exact, those of people nearly so, however years are loaded."""
from movielake.plans import totals
from movielake.plans.analytics_sql import _BASE, _with
from movielake.session import fresh_folder
from movielake.sources.inputs import Inputs
from tests.compare import duckdb_rows

EXACT_SQL = _with(_BASE, """, genres AS (
  SELECT imdb_title_id, start_year, unnest(CASE WHEN len(g) = 0 OR g IS NULL THEN [NULL] ELSE g END) AS genre
  FROM (SELECT *, list_distinct(list_filter(list_transform(string_split(genres, ','), lambda x: trim(x)), lambda x: x <> '')) AS g FROM eligible WHERE start_year IS NOT NULL)),
placed AS (
  SELECT DISTINCT g.*, a.region, p.nconst FROM genres g JOIN t_title_akas a ON a.titleId = g.imdb_title_id AND a.region IS NOT NULL
  LEFT JOIN t_title_principals p ON p.tconst = g.imdb_title_id)
SELECT concat_ws(',', CASE WHEN grouping(region) = 0 THEN 'region' END, CASE WHEN grouping(genre) = 0 THEN 'genre' END,
                 CASE WHEN grouping(start_year) = 0 THEN 'start_year' END) AS grouped_by,
       region, genre, start_year, count(DISTINCT imdb_title_id) AS movies, count(DISTINCT nconst) AS people
FROM placed GROUP BY CUBE (region, genre, start_year)""")


def check(rows, root):
    names, exact = duckdb_rows(root, EXACT_SQL)
    assert rows.columns == names
    found = {tuple(r)[:4]: tuple(r)[4:] for r in rows.collect()}
    assert len(found) == rows.count() == len(exact)
    for *key, movies, people in exact:
        assert found[tuple(key)][0] == movies, key
        assert abs(found[tuple(key)][1] - people) <= (0 if people < 100 else people / 20), key


def test_years_loaded_one_after_the_other(spark, sf001):
    dumps = [Inputs(spark, sf001).raw(t) for t in ("title_basics", "title_akas", "title_principals")]
    folder = fresh_folder(spark, "totals")
    recent = [2020, 2021]
    years = {r.start_year for r in totals.yearly_totals(*dumps).select("start_year").distinct().collect()}
    totals.load_years(folder, *dumps, sorted(years - set(recent)))
    for year in [*recent, 2020]:
        totals.load_years(folder, *dumps, [year])
    check(totals.catalogue_totals(totals.read_totals(spark, folder)), sf001)
