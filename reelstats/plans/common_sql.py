"""SQL fragments shared by the plain-SQL statements of the queries.

Each job's SQL constant restates, in plain set-based SQL over the stored tables,
what each query returns; the tests run it in DuckDB and compare. These
fragments are the current dimensions (last line per id wins) and the
segment rules, written once.
"""

# Current catalogue line per movie id.
LATEST_MOVIES_CTE = """latest_movies AS (
    SELECT movie_id, title, genres, line_no FROM (
        SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) AS rn
        FROM movies) WHERE rn = 1)"""

# One row per element of the current genre list ('' for an empty field).
MOVIE_GENRES_CTE = """movie_genres AS (
    SELECT movie_id, unnest(string_split(coalesce(genres, ''), '|')) AS genre
    FROM latest_movies)"""

# Current users line per user id.
LATEST_USERS_CTE = """latest_users AS (
    SELECT user_id, gender, age, occupation_id, zip_code, line_no FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) AS rn
        FROM users) WHERE rn = 1)"""

# Current occupation line per occupation id.
LATEST_OCCUPATIONS_CTE = """latest_occupations AS (
    SELECT occupation_id, occupation FROM (
        SELECT *, row_number() OVER (PARTITION BY occupation_id ORDER BY line_no DESC) AS rn
        FROM occupations) WHERE rn = 1)"""

# Each current user's occupation name, 'Unknown' for NULL or unlisted ids.
USER_OCCUPATION_CTE = """user_occupation AS (
    SELECT u.user_id, coalesce(o.occupation, 'Unknown') AS occupation
    FROM latest_users u LEFT JOIN latest_occupations o USING (occupation_id))"""

# Age bins, applied to a column named age.
AGE_GROUP_SQL = """CASE WHEN age < 18 THEN 'Under 18' WHEN age < 25 THEN '18-24'
    WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54'
    WHEN age >= 55 THEN '55+' END"""

# UTC calendar year of Unix seconds in a column named ts.
UTC_YEAR_SQL = "CAST(year(epoch_ms(ts * 1000)) AS INTEGER)"
UTC_MONTH_SQL = "CAST(month(epoch_ms(ts * 1000)) AS INTEGER)"


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"
