"""Parsing delivered text lines: plain SQL, a plain-Python parser, and quarantine laws."""

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, data_dir, duck
from reelstats import entrypoints as E
from reelstats.plans import loading
from reelstats.sources import raw_lines as RL
from reelstats.sources.sinks import read_current_parquet


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (E.load_rating_lines, loading.LOAD_RATING_LINES_SQL),
        (E.rating_line_quarantine, loading.RATING_LINE_QUARANTINE_SQL),
        (E.load_user_lines, loading.LOAD_USER_LINES_SQL),
    ],
    ids=["load_rating_lines", "rating_line_quarantine", "load_user_lines"],
)
def test_matches_plain_sql(spark, dataset, job, sql):
    root = data_dir(dataset)
    assert_same_rows(job(spark, root), duck(root), sql)


def split_quoted(text):
    """Plain-Python reading of a line with optional double-quoted fields; None if malformed."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(text[j])
                j += 1
            fields.append("".join(buf))
            if j == n:
                return fields
            if text[j] != ",":
                return None
            i = j + 1
        else:
            j = text.find(",", i)
            if j < 0:
                fields.append(text[i:])
                return fields
            fields.append(text[i:j])
            i = j + 1


def brute_force(lines, n_fields, int_positions):
    good, bad = {}, set()
    for file, line_no, line in lines:
        text = line[:-1] if line.endswith("\r") else line
        if text == "":
            continue
        fields = split_quoted(text)
        ok = fields is not None and len(fields) == n_fields
        if ok:
            for pos in int_positions:
                s = fields[pos].strip(" ")
                digits = s[1:] if s[:1] in "+-" else s
                if not (digits.isascii() and digits.isdigit()):
                    ok = False
        if ok:
            vals = list(fields)
            for pos in int_positions:
                vals[pos] = int(vals[pos].strip(" "))
            good[(file, line_no)] = tuple(vals)
        else:
            bad.add((file, line_no))
    return good, bad


# Made-up catalogue and occupation lines for the test, quoting and damage included.
INVENTED = [
    ("d/movies.txt", 1, '5,"Tide, The (1990)",Drama'),
    ("d/movies.txt", 2, '6,"Voyage ""Echo"" (1947)",Animation|Drama\r'),
    ("d/movies.txt", 3, "7,Tide, The (1990),Drama"),
    ("d/movies.txt", 4, " 8 ,  Spaced  ,"),
    ("d/movies.txt", 5, ""),
    ("d/movies.txt", 6, '9,"unterminated,Drama'),
    ("d/movies.txt", 7, "x1,Title,Drama"),
    ("d/movies.txt", 8, '10,"",'),
    ("d/occupation.txt", 1, "1,Baker\r"),
    ("d/occupation.txt", 2, "2,Teacher \r"),
    ("d/occupation.txt", 3, '3,"Doctor, MD"'),
    ("d/occupation.txt", 4, "\r"),
    ("d/occupation.txt", 5, "4"),
    ("d/occupation.txt", 6, "99999999999,Big"),
]


@pytest.mark.parametrize("kind,name,n,ints", [("movies", "movies.txt", 3, [0]), ("occupations", "occupation.txt", 2, [0])])
def test_quoted_files_match_plain_python(spark, kind, name, n, ints):
    raw = spark.read.parquet(data_dir("odd") + "/raw_lines.parquet")
    extra = spark.createDataFrame(INVENTED, "file string, line_no bigint, line string")
    raw = raw.unionByName(extra)
    rows = [tuple(r) for r in raw.where(RL.file_name("file") == name).collect()]
    good, bad = brute_force(rows, n, ints)
    if kind == "occupations":
        good = {k: v for k, v in good.items() if -(2**31) <= v[0] < 2**31}
        bad |= {k for k in brute_force(rows, n, ints)[0] if k not in good}
    parsed = RL.PARSERS[kind](raw)
    got_good = {
        (r[0], r[1]): tuple(r[2:]) for r in RL.good_rows(parsed, kind).collect()
    }
    got_bad = {(r.file, r.line_no) for r in RL.quarantine_rows(parsed).collect()}
    assert got_good == good
    assert got_bad == bad


def test_every_rating_line_is_good_bad_or_blank(spark):
    raw = spark.read.parquet(data_dir("odd") + "/raw_lines.parquet")
    parsed = RL.parse_rating_lines(raw)
    total = raw.where(RL.file_name("file").startswith("ratings")).count()
    by_status = {r.status: r["count"] for r in parsed.groupBy("status").count().collect()}
    assert sum(by_status.values()) == total
    assert by_status.get("bad", 0) > 0


def test_strict_mode_fails_and_writes_nothing(spark, scratch_dir):
    raw = spark.read.parquet(data_dir("sf0.01") + "/raw_lines.parquet")
    with pytest.raises(loading.BadLinesError):
        loading.load_lines(raw, "ratings", scratch_dir, strict=True)
    assert read_current_parquet(spark, scratch_dir + "/ratings") is None


def test_load_writes_typed_rows_and_quarantine(spark, scratch_dir):
    raw = spark.read.parquet(data_dir("sf0.01") + "/raw_lines.parquet")
    typed = loading.load_lines(raw, "ratings", scratch_dir)
    quarantine = read_current_parquet(spark, scratch_dir + "/ratings_quarantine")
    assert typed.count() > 0 and quarantine.count() > 0
    assert set(quarantine.select("reason").distinct().toPandas().reason) <= {"field_count", "bad_number"}
    assert typed.where(F.col("rating").isNull()).count() == 0


def test_quotes_open_a_field_only_at_its_start(spark):
    """Invented lines: quotes inside a field, very long quoted fields, unclosed and trailing text."""
    long = "x, " * 40_000
    lines = {
        '7,12" Single (1990),Drama': ("good", '12" Single (1990)'),
        f'8,"{long}""{long}",Drama': ("good", f'{long}"{long}'),
        '9,"' + '""' * 30_000 + '",Drama': ("good", '"' * 30_000),
        f'10,"{long},Drama': ("bad", None),
        '11,"Tide" x,Drama': ("bad", None),
        '12,"",': ("good", ""),
        ',"Tide",Drama': ("bad", "Tide"),
        "13," + "," * 20_000: ("bad", ""),
    }
    raw = spark.createDataFrame([("d/movies.txt", k, x) for k, x in enumerate(lines)], "file string, line_no long, line string")
    got = {r.line: (r.status, r.title) for r in RL.parse_movie_lines(raw).collect()}
    assert got == lines
