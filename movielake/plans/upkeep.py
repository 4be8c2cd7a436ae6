"""A lake that is kept up to date: years are added to it, and new documents and rating readings taken in.

All tables change in one commit, so readers never see a fact without its titles,
and a run that stops half way changes nothing.  See :mod:`movielake.sinks.parts`.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from movielake.config import Scope
from movielake.plans import movies as M
from movielake.plans.lake import require_rows
from movielake.schemas import LAKE_TABLE_ORDER, LAKE_TABLES, REFRESH_SCHEMA, columns
from movielake.sinks.compaction import compacted
from movielake.sinks.parts import PartedTables, Parts, place_of
from movielake.sources.documents import scan_documents, staging_rows
from movielake.sources.inputs import Inputs
from movielake.streaming.keep import RatingsTable
from movielake.streaming.merge import refreshed_ratings_fact

#: Names of the document files that the staging table has taken in.
FILES_TABLE = "tmdb_files"


def landed(rows: DataFrame, since: dt.datetime | None, until: dt.datetime | None) -> DataFrame:
    """Rows that landed at ``since`` or later and before ``until``."""
    if since:
        rows = rows.where(F.col("landed_at") >= F.lit(since))
    return rows.where(F.col("landed_at") < F.lit(until)) if until else rows


class KeptLake:
    """The seven lake tables under ``root``, for one region and language and any number of years.

    With ``live_ratings`` the ratings fact has the votes of the merged ratings
    (dump and feed), else those of the dump.
    """

    def __init__(self, inputs: Inputs, root: str, live_ratings: bool = False):
        self.inputs, spark = inputs, inputs.spark
        tables = {name: LAKE_TABLES[name] for name in LAKE_TABLE_ORDER} | {FILES_TABLE: (columns("file_name string"), [])}
        tables["movies_crew_names"] = (LAKE_TABLES["movies_crew_names"][0], [])
        self.live = None
        if live_ratings:
            tables["movies_ratings"] = (REFRESH_SCHEMA, LAKE_TABLES["movies_ratings"][1])
            self.live = RatingsTable(spark, f"{root.rstrip('/')}/merged_ratings")
        self.tables = PartedTables(spark, root, tables)

    def read(self, name: str) -> DataFrame:
        return self.tables.read(name)

    def add_year(self, scope: Scope, until: dt.datetime | None = None) -> None:
        """Loads a year into all seven tables, with the documents and readings landed before ``until``.

        Other years keep their rows, and loading a year again replaces it.
        Raises an error, and changes nothing, if the year has no titles.
        """
        parts = self.tables.parts()
        year = self._titles_and_people(scope, parts)
        if self.live:
            self.live.load_dump(self.inputs.raw("title_ratings"))
        known = self._taken_in(parts, None, until)
        titles, tmdb = self.tables.read("movies_titles", year), self.tables.read("tmdb_movies", known)
        details = M.movies_titles_details(self.inputs.raw("title_basics"), self.inputs.raw("title_akas"), tmdb, scope)
        year |= self.tables.write(details, "movies_titles_details")
        year |= self.tables.write(self._ratings(titles, tmdb), "movies_ratings")
        year |= self.tables.write(M.movies_finances(titles, tmdb), "movies_finances")
        self._commit(scope, known, year)

    def add_people(self, scope: Scope) -> None:
        """Loads a year into the titles, credits and people alone, on the terms of ``add_year``."""
        parts = self.tables.parts()
        self._commit(scope, parts, self._titles_and_people(scope, parts))

    def refresh(self, since: dt.datetime | None = None, until: dt.datetime | None = None) -> None:
        """Takes in the documents and readings landed at ``since`` or later and before ``until``.

        Facts and details are rewritten only in the regions and years of the
        movies that these mention; titles, credits and people stay.  What was
        taken in before changes nothing.
        """
        parts = self.tables.parts()
        known = self._taken_in(parts, since, until)
        if known != parts:
            self.tables.commit(known)

    def compact(self, file_size: int = 128 << 20) -> None:
        """Merges small data files into files of about ``file_size`` bytes, for all tables in one commit.

        Rows stay as they are, in the same partitions; credits and people also
        stay apart by the year they were loaded with.  Doing it again changes nothing.
        """
        before = parts = self.tables.parts()
        for name in self.tables.tables:
            options = {
                "tmdb_movies": {"merge_parts": True},
                FILES_TABLE: {"merge_parts": True},
                "movies_principal_crew": {"sort_by": ["imdb_title_id", "ordering"]},
                "movies_crew_names": {"by": ["birth_year"]},
            }
            parts = compacted(self.tables, name, parts, file_size, **options.get(name, {}))
        if parts != before:
            self.tables.commit(parts)

    def _taken_in(self, parts: Parts, since: dt.datetime | None, until: dt.datetime | None) -> Parts:
        """All parts with new documents and readings, and the facts of the movies that these mention written again."""
        documents, found = self._new_documents(parts, since, until)
        described = self._places(parts, found)
        rated = set(described)
        if self.live:
            readings = landed(self.inputs.feed(), since, until)
            self.live.merge_readings(readings)
            rated |= self._places(parts, readings.select("tconst"))
        return parts | documents | self._facts(parts | documents, described, rated)

    def _commit(self, scope: Scope, parts: Parts, year: Parts) -> None:
        """Replaces what the tables written for a year had of it."""
        written = {name for name, _ in year}
        others = {(name, part): path for (name, part), path in parts.items() if name not in written or place_of(part).get("start_year") != str(scope.year)}
        self.tables.commit(others | year)

    def _titles_and_people(self, scope: Scope, parts: Parts) -> Parts:
        """A year's titles, their credits, and the people these name who aren't in the lake with another year."""
        group = f"{scope.region}-{scope.language}-"
        if scope.year is None or any(name == "movies_principal_crew" and not part.startswith(group) for name, part in parts):
            raise ValueError("a lake takes one year at a time, all of the same region and language")
        label = f"{group}{scope.year}"
        titles = M.movies_titles(self.inputs.raw("title_basics"), self.inputs.raw("title_akas"), scope).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            require_rows(titles, "movies_titles")
            year = self.tables.write(titles, "movies_titles")
        finally:
            titles.unpersist()
        titles = self.tables.read("movies_titles", year)
        crew = M.movies_principal_crew(self.inputs.raw("title_principals"), titles)
        year |= self.tables.write(crew, "movies_principal_crew", label, sort_by=["imdb_title_id", "ordering"])
        named = M.movies_crew_names(self.inputs.raw("name_basics"), self.tables.read("movies_principal_crew", year))
        before = {key: path for key, path in parts.items() if key[0] == "movies_crew_names"}
        mine = before.pop(("movies_crew_names", label), None)
        people = named.join(self.tables.read("movies_crew_names", before), "imdb_name_id", "left_anti")
        if mine:
            # People whom this year brought in may by now be credited in others.
            old = self.tables.read("movies_crew_names", {("movies_crew_names", label): mine})
            people = people.unionByName(old.join(named, "imdb_name_id", "left_anti"))
        return year | self.tables.write(people, "movies_crew_names", label, by=["birth_year"])

    def _new_documents(self, parts: Parts, since: dt.datetime | None, until: dt.datetime | None) -> tuple[Parts, DataFrame]:
        """Stages the documents whose files weren't taken in yet: their parts, and the movies they name."""
        files = landed(self.inputs.documents(), since, until).join(self.tables.read(FILES_TABLE, parts), "file_name", "left_anti")
        if files.isEmpty():
            return {}, self.tables.read("tmdb_movies", {}).select("imdb_id")
        loads = [int(part.removeprefix("load-")) for name, part in parts if name == FILES_TABLE]
        label = f"load-{max(loads, default=-1) + 1:06d}"
        new = self.tables.write(files.select("file_name").distinct(), FILES_TABLE, label)
        new |= self.tables.write(staging_rows(scan_documents(files)), "tmdb_movies", label)
        return new, self.tables.read("tmdb_movies", new).select("imdb_id")

    def _places(self, parts: Parts, movies: DataFrame) -> set[tuple[str, str]]:
        """Region and year of the titles of some movies, given by id."""
        ids = movies.toDF("id").distinct()
        titles = self.tables.read("movies_titles", parts)
        found = titles.join(ids, F.col("imdb_title_id") == F.col("id"), "left_semi").select("region", "start_year").distinct()
        return {(region, str(year)) for region, year in found.collect()}  # a row for each partition at most

    def _ratings(self, titles: DataFrame, tmdb: DataFrame) -> DataFrame:
        if self.live:
            return refreshed_ratings_fact(titles, self.live.current(), tmdb)
        return M.movies_ratings(titles, self.inputs.raw("title_ratings"), tmdb)

    def _facts(self, parts: Parts, described: set[tuple[str, str]], rated: set[tuple[str, str]]) -> Parts:
        """Facts and details of some regions and years again, from the lake's own titles and documents."""

        def within(name: str, places: set[tuple[str, str]]) -> DataFrame:
            chosen = {(table, part): path for (table, part), path in parts.items() if table == name and tuple(place_of(part).values()) in places}
            return self.tables.read(name, chosen)

        tmdb, new = self.tables.read("tmdb_movies", parts), {}
        if described:
            details = within("movies_titles_details", described).drop("overview", "release_date").distinct()
            new |= self.tables.write(M.with_documents(details, tmdb), "movies_titles_details")
            new |= self.tables.write(M.movies_finances(within("movies_titles", described), tmdb), "movies_finances")
        if rated:
            new |= self.tables.write(self._ratings(within("movies_titles", rated), tmdb), "movies_ratings")
        return new
