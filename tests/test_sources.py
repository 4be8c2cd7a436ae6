"""Readers bind text dumps by name, keep text as written, and load JSON documents from files."""

import gzip
import json

from pyspark.sql import functions as F

from movielake.sources.documents import quarantine, read_document_folder, scan_documents
from movielake.sources.dumps import read_tsv, typed

# Invented dump rows: an unclosed quote, an extra column in the middle, reordered
# columns, null tokens, malformed numbers and an out-of-range integer.
BASICS = (
    "tconst\tprimaryTitle\textra\ttitleType\toriginalTitle\tisAdult\tstartYear\tendYear\truntimeMinutes\tgenres\n"
    'tt1\t"Quoted start\tx\tmovie\tOrig\t0\t2021\t\\N\t90\tDrama\n'
    "tt2\t  Spaced  \tx\tmovie\t\t0\tabc\t\\N\t1h 40m\t\\N\n"
    "tt3\tBig\tx\tshort\tBig\t2019\t99999999999\t\\N\t+15\tComedy,Drama\n"
    "tt3\tBig\tx\tshort\tBig\t2019\t99999999999\t\\N\t+15\tComedy,Drama\n"
)


def _write(path, text, compress=False):
    data = text.encode("utf-8")
    if compress:
        data = gzip.compress(data)
    path.write_bytes(data)
    return str(path)


def test_tsv_binds_by_name_and_keeps_text(spark, tmp_path):
    path = _write(tmp_path / "title.basics.tsv.gz", BASICS, compress=True)
    rows = {r.tconst: r for r in typed(read_tsv(spark, path), "title_basics").collect()}
    assert len(rows) == 3
    assert rows["tt1"].primaryTitle == '"Quoted start' and rows["tt1"].titleType == "movie"
    assert rows["tt1"].startYear == 2021 and rows["tt1"].runtimeMinutes == 90 and rows["tt1"].endYear is None
    assert rows["tt2"].primaryTitle == "  Spaced  " and rows["tt2"].originalTitle is None
    assert rows["tt2"].startYear is None and rows["tt2"].runtimeMinutes is None and rows["tt2"].genres is None
    assert rows["tt3"].isAdult == 2019 and rows["tt3"].startYear is None and rows["tt3"].runtimeMinutes == 15


def test_region_na_stays_text(spark, tmp_path):
    akas = "titleId\tordering\ttitle\tregion\tlanguage\ttypes\tattributes\tisOriginalTitle\ntt1\t1\tT\tNA\ten\t\\N\t\\N\t0\n"
    path = _write(tmp_path / "akas.tsv", akas)
    row = typed(read_tsv(spark, path), "title_akas").first()
    assert row.region == "NA" and row.ordering == 1 and row.types is None


def test_document_folder(spark, tmp_path):
    folder = tmp_path / "movies_list"
    folder.mkdir()
    # Invented documents: one object, one top-level array, a truncated file and a mistyped field.
    (folder / "1.json").write_text(json.dumps({"id": 1, "imdb_id": "tt1", "revenue": 3000000000, "genres": [{"id": 1, "name": "Drama"}]}, indent=2))
    (folder / "2.json").write_text(json.dumps([{"id": 2, "budget": 2.5}, {"id": 3, "revenue": "n/a"}]))
    (folder / "3.json").write_text('{"id": 4, "title": "cut')
    (folder / "4.json").write_text(json.dumps({"imdb_id": "tt9"}))
    docs = read_document_folder(spark, str(folder))
    scanned = {r.id: r for r in scan_documents(docs).collect()}
    assert set(scanned) == {1, 2, 3}
    assert scanned[1].revenue == 3000000000 and scanned[1].genre_names == ["Drama"] and scanned[1].element == 1
    assert scanned[2].budget is None and scanned[2].element == 1 and scanned[3].element == 2
    assert scanned[3].revenue is None and scanned[2].genre_names is None
    issues = {(r.file_name.rsplit("/", 1)[-1], r.element, r.reason, r.field) for r in quarantine(docs).collect()}
    assert issues == {
        ("2.json", 1, "mistyped", "budget"),
        ("2.json", 2, "mistyped", "revenue"),
        ("3.json", 0, "unparsable", None),
        ("4.json", 1, "no_id", None),
    }
    assert docs.where(F.col("landed_at").isNull()).count() == 0


def test_role_lists_must_hold_only_strings(spark, tmp_path):
    from movielake.plans.people import character_names

    # Invented credits: a good list, a list with a null, a list with a number, a broken list.
    rows = "tconst\tordering\tnconst\tcategory\tjob\tcharacters\n"
    rows += 'tt1\t1\tnm1\tactor\t\\N\t["Ann","Bo"]\n'
    rows += 'tt1\t2\tnm2\tactor\t\\N\t["Cy",null]\n'
    rows += 'tt1\t3\tnm3\tactor\t\\N\t["Di",3]\n'
    rows += 'tt1\t4\tnm4\tactor\t\\N\t["Ed"\n'
    path = _write(tmp_path / "principals.tsv", rows)
    got = sorted((r.ordering, r.position, r.character) for r in character_names(read_tsv(spark, path)).collect())
    assert got == [(1, 1, "Ann"), (1, 2, "Bo")]
