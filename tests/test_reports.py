"""Report jobs: body lines against plain SQL, written text, reruns and delivery folders."""

import pytest

from support import assert_same_rows, data_dir, duck
from reelstats import entrypoints as E
from reelstats.functions import format_mean
from reelstats.plans import reports as REP
from reelstats.plans import deliveries
from reelstats.plans.loading import BadLinesError
from reelstats.sources.sinks import read_current_text


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (E.movie_report_job, REP.MOVIE_REPORT_JOB_SQL),
        (E.genre_report_job, REP.GENRE_REPORT_JOB_SQL),
        (E.gender_report_job, REP.GENDER_REPORT_JOB_SQL),
        (E.age_group_report_job, REP.AGE_GROUP_REPORT_JOB_SQL),
        (E.occupation_report_job, REP.OCCUPATION_REPORT_JOB_SQL),
        (E.yearly_report_job, REP.YEARLY_REPORT_JOB_SQL),
    ],
    ids=["movie", "genre", "gender", "age_group", "occupation", "yearly"],
)
def test_report_lines_match_plain_sql(spark, dataset, job, sql):
    root = data_dir(dataset)
    assert_same_rows(job(spark, root), duck(root), sql)


def test_mean_format_rounds_half_even_on_exact_double(spark):
    values = [3.625, 3.875, 2.675, 1234.5, 4.125, -0.005]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(format_mean("x")).collect()]
    assert got == [f"{v:.2f}" for v in values]


def test_written_report_has_header_sections_and_order(spark, scratch_dir):
    root = data_dir("sf0.01")
    t = E.TableSet(spark, root)
    body = REP.report_job("movie", t.ratings, t.movies, t.users, t.occupations, scratch_dir + "/movie")
    lines = [r.value for r in read_current_text(spark, scratch_dir + "/movie").collect()]
    listing = [r.line for r in body.where("section = 'movies'").orderBy("rank").collect()]
    best = body.where("section = 'best'").first().line
    assert lines == [REP.HEADERS["movie"], *listing, "", REP.HEADERS["best"].format(min_count=5), best]


def test_no_qualifying_movie_prints_the_notice(spark):
    root = data_dir("sf0.001")
    body = E.movie_report_job(spark, root, min_count=10**9)
    assert body.where("section = 'best'").first().line == REP.NO_BEST_MOVIE


def test_all_reports_rerun_writes_nothing_new(spark, scratch_dir):
    root = data_dir("sf0.001")
    first = {r.report: r.body_lines for r in E.all_reports_job(spark, root, scratch_dir).collect()}
    assert sorted(first) == sorted(REP.REPORTS)
    versions = {r: sorted(__import__("os").listdir(f"{scratch_dir}/{r}")) for r in REP.REPORTS}
    second = {r.report: r.body_lines for r in E.all_reports_job(spark, root, scratch_dir).collect()}
    assert first == second
    assert versions == {r: sorted(__import__("os").listdir(f"{scratch_dir}/{r}")) for r in REP.REPORTS}
    assert first["yearly"] == E.yearly_report_job(spark, root).count()


def test_all_reports_replace_those_of_other_inputs(spark, scratch_dir):
    """Changed ratings and a changed minimum count both give new reports in the same folder."""
    t = E.TableSet(spark, data_dir("sf0.001"))
    half = t.ratings.where("movie_id % 2 = 0")
    run = lambda ratings, n: {
        r.report: r.body_lines
        for r in REP.all_reports_job(ratings, t.movies, t.users, t.occupations, scratch_dir, n).collect()
    }
    few, all_ = run(half, 5), run(t.ratings, 5)
    assert few["movie"] < all_["movie"] == E.movie_report_job(spark, t.root).count()
    run(t.ratings, 10**9)
    assert read_current_text(spark, scratch_dir + "/movie").where(f"value = '{REP.NO_BEST_MOVIE}'").count() == 1


def test_report_replaces_the_one_in_its_folder(spark, scratch_dir):
    root = data_dir("sf0.001")
    E.movie_report_job(spark, root, min_count=5, out_dir=scratch_dir)
    E.movie_report_job(spark, root, min_count=10**9, out_dir=scratch_dir)
    lines = [r.value for r in read_current_text(spark, scratch_dir).collect()]
    assert lines[-1] == REP.NO_BEST_MOVIE


def test_drop_load_is_idempotent_and_counts_every_line(spark, scratch_dir):
    root = data_dir("odd")
    first = E.drop_load_job(spark, root, scratch_dir)
    rows = {(r.folder, r.file_name): (r.good_lines, r.bad_lines, r.blank_lines) for r in first.collect()}
    raw = spark.read.parquet(root + "/raw_lines.parquet")
    per_file = {(r.file.rsplit("/", 1)[0], r.file.rsplit("/", 1)[1]): r["count"] for r in raw.groupBy("file").count().collect()}
    assert {k: sum(v) for k, v in rows.items()} == per_file
    again = {(r.folder, r.file_name): (r.good_lines, r.bad_lines, r.blank_lines) for r in E.drop_load_job(spark, root, scratch_dir).collect()}
    assert again == rows
    loaded = deliveries.read_loaded(spark, scratch_dir, "ratings")
    assert loaded.count() == sum(v[0] for k, v in rows.items() if k[1].startswith("ratings"))


def test_drop_reports_strict_mode_fails(spark):
    with pytest.raises(BadLinesError):
        E.drop_reports_job(spark, data_dir("sf0.01"), strict=True)


def test_drop_reports_cover_all_six(spark):
    out = E.drop_reports_job(spark, data_dir("sf0.01"))
    assert {r.report for r in out.select("report").distinct().collect()} == set(REP.REPORTS)


def test_all_reports_completes_a_report_stopped_mid_write(spark, scratch_dir):
    import os

    root = data_dir("sf0.001")
    # A version folder without its success marker, as a stopped write leaves it.
    stopped = f"{scratch_dir}/genre/v-0000000000000-stopped"
    os.makedirs(stopped)
    with open(f"{stopped}/part-00000.txt", "w") as f:
        f.write("half a report\n")
    out = {r.report: r.body_lines for r in E.all_reports_job(spark, root, scratch_dir).collect()}
    assert out["genre"] == E.genre_report_job(spark, root).count()
    lines = [r.value for r in read_current_text(spark, f"{scratch_dir}/genre").collect()]
    assert "half a report" not in lines and lines[0] == REP.HEADERS["genre"]
