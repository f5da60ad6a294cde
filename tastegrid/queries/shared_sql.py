"""DuckDB SQL expressions, CTEs and query builders shared by several analyses."""

# The Sunday nearest to ``ts``, as epoch seconds and as a date.
WEEK_START_SQL = "(CAST(floor((ts + 43200) / 604800) AS BIGINT) * 604800 + 259200)"
WEEK_SQL = f"CAST(make_timestamp({WEEK_START_SQL} * 1000000) AS DATE)"
YEAR_SQL = "CAST(year(make_timestamp(ts * 1000000)) AS INT)"

FEATURES_CTE = f"""
movie_years AS (
    SELECT item_id, TRY_CAST(regexp_extract(title, '[(]([0-9]{{4}})[)]', 1) AS INT) AS release_year,
           CAST(release_year <= 1980 AS INT) AS is_classic
    FROM movies),
movie_genres AS (
    SELECT item_id, title, unnest(string_split(genres, '|')[1:8]) AS genre FROM movies),
rated AS (SELECT * FROM ratings WHERE rating IS NOT NULL),
dated AS (
    SELECT *, {WEEK_SQL} AS rating_week, {WEEK_START_SQL} AS week_start, {YEAR_SQL} - release_year AS lapse
    FROM rated LEFT JOIN movie_years USING (item_id)),
active AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS n_user FROM rated QUALIFY n_user >= 150),
genre_rows AS (SELECT * FROM active JOIN movie_genres USING (item_id))"""

WARM_CTE = """
warm AS (
    SELECT * FROM probe_ratings
    WHERE user_id IN (SELECT user_id FROM rated) AND item_id IN (SELECT item_id FROM rated))"""

EFFECTS_CTE = f"""{FEATURES_CTE},
overall AS (SELECT avg(rating) AS mu FROM rated),
centred AS (SELECT *, rating - (SELECT mu FROM overall) AS surplus FROM dated),
items AS (
    SELECT item_id, count(*) AS n_item, avg(surplus) AS item_plain,
           sum(surplus) / (count(*) + 1.75) AS b_item
    FROM centred GROUP BY item_id),
users AS (
    SELECT user_id, count(*) AS n_user, avg(surplus - item_plain) AS user_plain,
           sum(surplus - b_item) / (count(*) + 5) AS b_user
    FROM centred JOIN items USING (item_id) GROUP BY user_id),
after_users AS (
    SELECT *, surplus - b_item - b_user AS remainder
    FROM centred JOIN items USING (item_id) JOIN users USING (user_id)),
eras AS (
    SELECT is_classic AS era, count(*) AS n_era, avg(remainder) AS b_era
    FROM after_users GROUP BY is_classic),
after_eras AS (
    SELECT *, remainder - b_era AS residual
    FROM after_users JOIN eras ON is_classic IS NOT DISTINCT FROM era),
likings AS (
    SELECT user_id, genre, count(*) AS n_rows, avg(residual) AS b_genre
    FROM after_eras JOIN movie_genres USING (item_id)
    WHERE n_user >= 150 GROUP BY user_id, genre),
trend AS (
    SELECT count(*) AS n_rows,
           if(count(DISTINCT week_start) > 1, regr_slope(remainder, week_start / 604800), 0)
               AS slope,
           coalesce(avg(remainder) - slope * avg(week_start / 604800), 0) AS intercept
    FROM after_users WHERE ts IS NOT NULL)"""

TREND_LINE_SQL = f"""
coalesce((SELECT intercept FROM trend) + (SELECT slope FROM trend) * {WEEK_START_SQL} / 604800, 0)"""

VALID_EVENTS_CTE = """
valid_events AS (
    SELECT DISTINCT event_id, user_id, item_id, rating, ts FROM rating_events
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
      AND rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5))"""

CATALOGUE_UPDATE_CTE = """
movie_fields AS (
    SELECT line_no, string_split(line, '::') AS fields
    FROM movie_lines WHERE trim(line, ' ') <> ''),
movie_entries AS (
    SELECT line_no,
           CASE WHEN regexp_full_match(fields[1], ' *[0-9]{1,18} *')
                THEN TRY_CAST(fields[1] AS BIGINT) END AS item_id,
           coalesce(fields[2], '') AS title,
           coalesce(array_to_string(fields[3:], '::'), '') AS genres
    FROM movie_fields),
edition AS (
    SELECT item_id, title, genres FROM movie_entries WHERE item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY line_no DESC) = 1)"""


def scored_cte(table: str) -> str:
    """Build the ``scored`` CTE, which adds the additive model's terms to each row of ``table``."""
    return f"""
scored AS (
    SELECT {table}.*, (SELECT mu FROM overall) AS mu, n_item IS NULL OR n_user IS NULL AS is_cold,
           coalesce(n_item, 0) AS n_item, coalesce(n_user, 0) AS n_user,
           coalesce(item_plain, 0) AS item_plain, coalesce(user_plain, 0) AS user_plain,
           coalesce(b_item, 0) AS b_item, coalesce(b_user, 0) AS b_user, coalesce(b_era, 0) AS b_era
    FROM {table} LEFT JOIN items USING (item_id) LEFT JOIN users USING (user_id)
    LEFT JOIN movie_years USING (item_id) LEFT JOIN eras ON is_classic IS NOT DISTINCT FROM era)"""


SCORED_PROBE_CTE = f"""{EFFECTS_CTE}, {scored_cte("probe_ratings")},
genre_terms AS (
    SELECT user_id, item_id, avg(coalesce(b_genre, 0)) AS liking
    FROM probe_ratings JOIN movie_genres USING (item_id) LEFT JOIN likings USING (user_id, genre)
    GROUP BY user_id, item_id),
scored_with_genre AS (
    SELECT *, coalesce(liking, 0) AS b_genre
    FROM scored LEFT JOIN genre_terms USING (user_id, item_id))"""


def box_plot_sql(source: str, group_keys: str, min_ratings: int = 1) -> str:
    """Build a query for box plot statistics of the ratings in ``source`` by ``group_keys``."""
    return f"""
WITH {FEATURES_CTE},
placed AS (
    SELECT {group_keys}, rating, quantile_cont(rating, 0.25) OVER grp AS q1,
           quantile_cont(rating, 0.5) OVER grp AS median, quantile_cont(rating, 0.75) OVER grp AS q3
    FROM {source} WINDOW grp AS (PARTITION BY {group_keys})),
marked AS (
    SELECT *, rating BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside FROM placed)
SELECT {group_keys}, count(*) AS n, q1, median, q3, min(rating) FILTER (inside) AS whisker_low,
       max(rating) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM marked GROUP BY {group_keys}, q1, median, q3 HAVING count(*) >= {min_ratings}"""


def top_ten_movies_sql(source: str) -> str:
    """Build a query for the ten top-rated movies in ``source`` with more than 150 ratings."""
    return f"""
SELECT CAST(row_number() OVER (ORDER BY mean_rating DESC, item_id) AS INT) AS place,
       item_id, title, n, mean_rating
FROM (SELECT item_id, count(*) AS n, avg(rating) AS mean_rating FROM {source} GROUP BY item_id)
LEFT JOIN movies USING (item_id) WHERE n > 150 QUALIFY place <= 10"""
