"""Reports straight from folders of text files. All lines are made up for these tests."""

import os

import pytest

from reelstats.plans import deliveries
from reelstats.plans.loading import BadLinesError
from reelstats.sources.sinks import read_current_parquet, read_current_text
from reelstats.sources.text import read_lines

FILES = {
    "a/ratings_1.txt": "1,10,4,0\n1,10,4,0\r\nbad line\n\n",
    "a/users.txt": "1,F,30,1,x\n1,M,30,1,x\n",
    "a/occupation.txt": "1,nurse\n",
    "a/movies.txt": '10,"Tide, The (1990)",War\n',
    "b/ratings_2.txt": "2,11,2,31536000\n",
    "b/users.txt": "1,F,60,1,x",
    "b/movies.txt": "11,Mist (1991),Drama\n10,Tide (1990),Drama|War\n",
}


@pytest.fixture
def folder(scratch_dir):
    for name, text in FILES.items():
        path = os.path.join(scratch_dir, "data", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as file:
            file.write(text)
    return os.path.join(scratch_dir, "data")


def test_reports_of_all_subfolders(spark, scratch_dir, folder):
    out = deliveries.text_reports_job(spark, folder, f"{scratch_dir}/out", {"genre": "== Genres =="})
    rows = {(r.report, r.section, r["rank"]): r.line for r in out.collect()}
    assert rows["movie", "movies", 1] == "MovieID: 10, Title: Tide, The (1990), Avg: 4.00, Count: 2"
    assert rows["movie", "movies", 2] == "MovieID: 10, Title: Tide (1990), Avg: 4.00, Count: 2"
    assert rows["gender", "body", 2] == "MovieID: 10, Title: Tide (1990), F: 4.00(2), M: N/A"
    assert "55+: 4.00(2)" in rows["age_group", "body", 1]
    assert rows["genre", "body", 1] == "Genre: War, Avg: 4.00, Count: 2"
    text = [r.value for r in read_current_text(spark, f"{scratch_dir}/out/genre").collect()]
    assert text == ["== Genres ==", "Genre: War, Avg: 4.00, Count: 2", "Genre: Drama, Avg: 3.33, Count: 3"]
    bad = read_current_parquet(spark, f"{scratch_dir}/out/quarantine").collect()
    assert [(r.file[-15:], r.line_no, r.line, r.reason) for r in bad] == [("a/ratings_1.txt", 3, "bad line", "field_count")]


def test_strict_mode_writes_nothing(spark, scratch_dir, folder):
    with pytest.raises(BadLinesError):
        deliveries.text_reports_job(spark, folder, f"{scratch_dir}/out", strict=True)
    assert not os.path.exists(f"{scratch_dir}/out")


def test_lines_of_split_files_are_numbered(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/long")
    with open(f"{scratch_dir}/long/x.txt", "w") as file:
        file.writelines(f"line {k}\n" for k in range(1, 5001))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8000")
    try:
        rows = read_lines(spark, f"{scratch_dir}/long").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted((r.line_no, r.line) for r in rows) == [(k, f"line {k}") for k in range(1, 5001)]
