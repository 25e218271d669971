"""Common table expressions shared by the plans' SQL statements, in DuckDB's dialect.

They aim to be plainly right, not fast: they form every pair that the plans take care to avoid.
"""

VALID_RATINGS_CTE = """
valid AS (
    SELECT *, (ts % 10)::INT AS bucket,
           CASE WHEN ts % 10 < 6 THEN 'train' WHEN ts % 10 < 8 THEN 'validation' ELSE 'test' END AS split
    FROM ratings
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL AND isfinite(rating)
)"""

# Valid ratings with the stored model's score, which is null without both vectors.
SCORED_RATINGS_CTE = f"""{VALID_RATINGS_CTE},
scored AS (
    SELECT valid.*, list_dot_product(u.features, i.features) AS score
    FROM valid LEFT JOIN user_factors u USING (user_id) LEFT JOIN item_factors i USING (item_id)
)"""

GENRE_NAMES_CTE = """
genre_names AS (
    SELECT DISTINCT item_id, genre
    FROM (SELECT item_id, unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE genre <> ''
)"""

RATER_COUNTS_CTE = """
raters AS (SELECT item_id, count(DISTINCT user_id) AS n_raters FROM valid GROUP BY item_id)"""

# The distinct feed events that give a rating.
LIVE_RATINGS_CTE = """
live AS (SELECT DISTINCT * FROM rating_feed WHERE isfinite(rating))"""

REQUESTED_USERS_SUBQUERY = (
    "(SELECT * FROM user_factors SEMI JOIN rec_requests USING (user_id))"
)


def build_ranked_cte(
    users: str = "user_factors",
    seen: str = "valid",
    name: str = "ranked",
    order: str = "score",
) -> str:
    """Every catalog item with a vector that a user of ``users`` does not have in ``seen``, with its rank."""
    return f"""
{name} AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY {order} DESC, item_id)::INT AS rec_rank
    FROM (
        SELECT user_id, item_id, list_dot_product(u.features, i.features) AS score
        FROM {users} u, (SELECT * FROM item_factors SEMI JOIN movies USING (item_id)) i
    ) ANTI JOIN {seen} USING (user_id, item_id)
)"""


def _parse_integer_sql(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS BIGINT) END"


PARSED_RATINGS_CTE = f"""
parsed_ratings AS (
    SELECT *, CASE WHEN len(f) < 4 THEN 'field_count' WHEN user_id IS NULL THEN 'user_id'
                   WHEN item_id IS NULL THEN 'item_id' WHEN NOT coalesce(isfinite(rating), false) THEN 'rating'
                   WHEN ts IS NULL THEN 'ts' END AS reason
    FROM (
        SELECT *, {_parse_integer_sql("f[1]")} AS user_id, {_parse_integer_sql("f[2]")} AS item_id, {_parse_integer_sql("f[4]")} AS ts,
               CASE WHEN regexp_full_match(f[3], ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                    THEN try_cast(f[3] AS DOUBLE) END AS rating
        FROM (SELECT *, string_split(line, '::') AS f FROM rating_lines)
    )
)"""

PARSED_CATALOG_CTE = f"""
parsed_catalog AS (
    SELECT *, {_parse_integer_sql("f[1]")} AS item_id, f[2] AS title, f[3] AS genres,
           CASE WHEN len(f) < 3 THEN 'field_count' WHEN item_id IS NULL THEN 'item_id'
                WHEN f[3] = '' THEN 'genres' END AS reason
    FROM (SELECT *, string_split(line, '::') AS f FROM movie_lines)
),
entries AS (
    SELECT item_id, title, genres FROM parsed_catalog WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY line_id DESC) = 1
)"""
