"""Delivered text files scanned directly: edge rows with known answers, and strictness."""

import os

import pytest

from reelstats import entrypoints as E
from reelstats.functions import AGE_LABELS
from reelstats.plans import rating_stats as R
from reelstats.plans import reports as REP
from reelstats.plans.reports import HEADERS
from reelstats.sources import text
from reelstats.sources.sinks import read_current_text

# Made-up delivery files for the test: duplicate ids, unknown keys, an empty
# genre field, a gender outside F/M, an unlisted occupation and year edges.
FILES = {
    "movies.txt": "1,Alpha (2001),Drama|Noir\n2,Beta (2002),Drama\n3,Gamma (2003),Comedy\n4,Delta (2004),\n5,Unrated (2005),Western\n",
    "users.txt": "1,F,17,1,01234\n2,F,70,4,20000\n2,M,18,2,20000\n3,F,54,3,30000\n4,M,55,99,40000\n5,X,25,2,50000\n",
    "occupation.txt": "1,Baker\n2,Pilot\n3,Baker\n4,Judge\n",
    "ratings_a.txt": "1,1,4.0,1577836799\n2,1,4.0,1577836800\n3,1,4.5,1577836800\n4,1,3.5,1577836800\n"
    "2,2,5.0,1577836799\n2,2,3.0,1577836800\n3,2,4.0,1577836800\n5,2,4.0,1577836800\n",
    "ratings_b.txt": "1,1,4.0,1577836799\n9,2,4.0,1577836800\n1,3,4.5,1577836800\n1,3,4.5,1609459200\n"
    "3,3,4.5,1609459200\n3,3,5.0,1609459200\n9,4,2.0,1609459200\n4,77,1.0,1609459200\n",
}


@pytest.fixture
def delivery(spark, scratch_dir):
    for name, body in FILES.items():
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8") as f:
            f.write(body)
    d = scratch_dir
    ratings = text.union_shards(
        text.scan_ratings(spark, f"{d}/ratings_a.txt"), text.scan_ratings(spark, f"{d}/ratings_b.txt")
    )
    return {
        "ratings": ratings,
        "movies": text.scan_movies(spark, f"{d}/movies.txt"),
        "users": text.scan_users(spark, f"{d}/users.txt"),
        "occupations": text.scan_occupations(spark, f"{d}/occupation.txt"),
    }


def cells(df, key, pairs):
    out = {}
    for r in df.collect():
        out[r[key]] = tuple(
            None if r[c] == 0 else (f"{r[a]:.2f}", r[c]) for a, c in pairs
        )
    return out


def test_movie_and_best_movie(delivery):
    t = delivery
    got = {r.movie_id: (f"{r.avg_rating:.2f}", r.rating_count) for r in R.movie_rating_stats(t["ratings"], t["movies"]).collect()}
    assert got == {1: ("4.00", 5), 2: ("4.00", 5), 3: ("4.62", 4), 4: ("2.00", 1)}
    assert [r.movie_id for r in R.top_rated_movie(t["ratings"], t["movies"]).collect()] == [1]
    assert R.top_rated_movie(t["ratings"], t["movies"], min_count=6).count() == 0


def test_genres(delivery):
    t = delivery
    got = [(r.genre, f"{r.avg_rating:.2f}", r.rating_count) for r in R.genre_rating_stats(t["ratings"], t["movies"]).collect()]
    assert got == [("Comedy", "4.62", 4), ("Drama", "4.00", 10), ("Noir", "4.00", 5), ("", "2.00", 1)]


def test_gender_and_age_crosstabs(delivery):
    t = delivery
    g = cells(R.movie_rating_by_gender(t["ratings"], t["users"], t["movies"]), "movie_id", [("f_avg", "f_count"), ("m_avg", "m_count")])
    assert g == {
        1: (("4.17", 3), ("3.75", 2)),
        2: (("4.00", 1), ("4.00", 2)),
        3: (("4.62", 4), None),
        4: (None, None),
    }
    pairs = [(f"{p}_avg", f"{p}_count") for p in ["under_18", "age_18_24", "age_25_34", "age_35_44", "age_45_54", "age_55_plus"]]
    a = cells(R.movie_rating_by_age_group(t["ratings"], t["users"], t["movies"]), "movie_id", pairs)
    assert a == {
        1: (("4.00", 2), ("4.00", 1), None, None, ("4.50", 1), ("3.50", 1)),
        2: (None, ("4.00", 2), ("4.00", 1), None, ("4.00", 1), None),
        3: (("4.50", 2), None, None, None, ("4.75", 2), None),
        4: (None, None, None, None, None, None),
    }


def test_occupation_and_years(delivery):
    t = delivery
    occ = [(r.occupation, f"{r.avg_rating:.2f}", r.rating_count) for r in R.occupation_rating_stats(t["ratings"], t["users"], t["occupations"]).collect()]
    assert occ == [("Baker", "4.38", 8), ("Pilot", "4.00", 4), ("Unknown", "2.62", 4)]
    years = [(r.year, f"{r.avg_rating:.2f}", r.rating_count) for r in R.yearly_rating_stats(t["ratings"]).collect()]
    assert years == [(2019, "4.33", 3), (2020, "3.94", 8), (2021, "3.40", 5)]


def test_report_cells_print_na_and_half_even(delivery):
    t = delivery
    lines = [r.line for r in REP.report_body("gender", t["ratings"], t["movies"], t["users"], t["occupations"]).orderBy("rank").collect()]
    assert lines[2] == "MovieID: 3, Title: Gamma (2003), F: 4.62(4), M: N/A"
    assert lines[3] == "MovieID: 4, Title: Delta (2004), F: N/A, M: N/A"


def test_quoted_title_and_strict_lines(spark, scratch_dir):
    with open(f"{scratch_dir}/movies.txt", "w") as f:
        f.write('1,"A, The",Drama\r\n')
    assert text.scan_movies(spark, f"{scratch_dir}/movies.txt").first().title == "A, The"
    with open(f"{scratch_dir}/bad_movies.txt", "w") as f:
        f.write("1,A, The,Drama\n")
    with pytest.raises(Exception):
        text.scan_movies(spark, f"{scratch_dir}/bad_movies.txt").collect()
    for bad in ["1,2,3.0\n", "1,2,3.0,4,5\n", "1,2,,4\n", "1,2,x,4\n"]:
        path = f"{scratch_dir}/r{abs(hash(bad))}.txt"
        with open(path, "w") as f:
            f.write(bad)
        with pytest.raises(Exception):
            text.scan_ratings(spark, path).collect()
    with open(f"{scratch_dir}/blank.txt", "w") as f:
        f.write("1,2,3.0,4\n\n 5 , 6 ,4.5 , 7\n")
    rows = text.scan_ratings(spark, f"{scratch_dir}/blank.txt").orderBy("user_id").collect()
    assert [tuple(r) for r in rows] == [(1, 2, 3.0, 4), (5, 6, 4.5, 7)]


def test_utc_year_around_the_epoch(spark):
    # The session runs in a non-UTC zone; years must still be UTC years.
    df = spark.createDataFrame([(1, 1, 4.0, -1), (1, 2, 4.0, 0)], "user_id long, movie_id long, rating double, ts long")
    years = sorted(r.year for r in R.yearly_rating_stats(df).collect())
    assert years == [1969, 1970]


def test_six_reports_from_text_files(spark, scratch_dir):
    """Invented deliveries; the whole text of each report is written out by hand."""
    files = {
        "ratings_1.txt": "1,10,4.0,1577836800\r\n2,10,3.0,1577836800\r\n1,20,5.0,1609459200",
        "ratings_2.txt": "3,10,4.5,1609459200\r\n9,20,2.0,1609459200",
        "movies.txt": '10,Alpha: Part II (2001),Drama|Noir\r\n20,"Beta, The (2002)",Drama\r\n30,Unrated (2003),Noir',
        "users.txt": "1,F,17,1,01234\r\n2,M,35,2,20000\r\n3,F,60,7,30000",
        "occupation.txt": "1,Baker\r\n2,Pilot",
    }
    for name, content in files.items():
        with open(f"{scratch_dir}/{name}", "w", newline="") as f:
            f.write(content)
    at = lambda name: f"{scratch_dir}/{name}"
    E.text_file_reports(
        spark, [at("ratings_1.txt"), at("ratings_2.txt")], at("movies.txt"), at("users.txt"),
        at("occupation.txt"), at("out"), min_count=3, headers={"yearly": "By year"},
    )
    age = lambda *cells: ", ".join(f"{label}: {cell}" for label, cell in zip(AGE_LABELS, cells, strict=True))
    want = {
        "movie": [
            HEADERS["movie"], "MovieID: 10, Title: Alpha: Part II (2001), Avg: 3.83, Count: 3",
            "MovieID: 20, Title: Beta, The (2002), Avg: 3.50, Count: 2", "",
            HEADERS["best"].format(min_count=3), "Title: Alpha: Part II (2001), Avg: 3.83, Count: 3",
        ],
        "genre": [HEADERS["genre"], "Genre: Noir, Avg: 3.83, Count: 3", "Genre: Drama, Avg: 3.70, Count: 5"],
        "gender": [
            HEADERS["gender"], "MovieID: 10, Title: Alpha: Part II (2001), F: 4.25(2), M: 3.00(1)",
            "MovieID: 20, Title: Beta, The (2002), F: 5.00(1), M: N/A",
        ],
        "age_group": [
            HEADERS["age_group"],
            "MovieID: 10, Title: Alpha: Part II (2001), " + age("4.00(1)", "N/A", "N/A", "3.00(1)", "N/A", "4.50(1)"),
            "MovieID: 20, Title: Beta, The (2002), " + age("5.00(1)", *["N/A"] * 5),
        ],
        "occupation": [
            HEADERS["occupation"], "Occupation: Baker, Avg: 4.50, Count: 2",
            "Occupation: Unknown, Avg: 3.25, Count: 2", "Occupation: Pilot, Avg: 3.00, Count: 1",
        ],
        "yearly": ["By year", "Year: 2020, Avg: 3.50, Count: 2", "Year: 2021, Avg: 3.83, Count: 3"],
    }
    for report, lines in want.items():
        assert [r.value for r in read_current_text(spark, at(f"out/{report}")).collect()] == lines, report
