"""DuckDB reference queries for ``plans.reports``."""

from reeltally.plans.shared_sql import (
    COUNTED_RATINGS,
    DATED_RATINGS,
    FINITE_RATINGS,
    MEASURES,
    window_start_sql,
)

TIME_ROLLUP = f"""
SELECT movie_id, grain, date_trunc(grain, rated_at) AS period_start, {MEASURES}
FROM (SELECT *, unnest(['hour', 'day', 'week', 'month']) AS grain FROM {DATED_RATINGS})
GROUP BY ALL
"""

DAILY_TOTALS_HISTORY = f"""
WITH rated AS (SELECT *, received_at::DATE AS rated_on FROM {COUNTED_RATINGS})
SELECT movie_id, valid_from, min(rated_on) FILTER (rated_on > valid_from) AS valid_to,
    count(*) FILTER (rated_on = valid_from) AS day_count,
    count(*) FILTER (rated_on <= valid_from) AS rating_count,
    sum(rating) FILTER (rated_on <= valid_from) AS rating_sum,
    avg(rating) FILTER (rated_on <= valid_from) AS rating_average
FROM (SELECT DISTINCT movie_id, rated_on AS valid_from FROM rated) JOIN rated USING (movie_id)
GROUP BY movie_id, valid_from
"""

TRAILING_AVERAGE = f"""
WITH rated AS (SELECT *, rated_at::DATE AS rated_on FROM {DATED_RATINGS})
SELECT movie_id, rating_day, count(*) FILTER (rated_on > rating_day - 7) AS recent_count,
    avg(rating) FILTER (rated_on > rating_day - 7) AS recent_average, avg(rating) AS overall_average
FROM (SELECT DISTINCT movie_id, rated_on AS rating_day FROM rated) JOIN rated USING (movie_id)
WHERE rated_on <= rating_day GROUP BY movie_id, rating_day
"""

RATING_BURSTS = f"""
WITH busy AS (
    SELECT movie_id, {window_start_sql("received_at", 300)} AS window_start,
        count(*) AS rating_count, avg(rating) AS rating_average
    FROM {FINITE_RATINGS} GROUP BY ALL HAVING rating_count >= 15)
SELECT busy.*, count(rating) AS prior_count, avg(rating) AS prior_average
FROM busy LEFT JOIN {FINITE_RATINGS} AS rated ON rated.movie_id = busy.movie_id
    AND received_at >= window_start - INTERVAL 24 HOURS AND received_at < window_start
GROUP BY ALL HAVING 288 * any_value(rating_count) >= 10 * prior_count
"""

TOP_RATED_MOVIES = f"""
SELECT movie_id,
    row_number() OVER (ORDER BY round(avg(rating), 9) DESC, count(*) DESC, movie_id) AS place,
    count(*) AS rating_count, avg(rating) AS rating_average, movie_name
FROM {FINITE_RATINGS} LEFT JOIN movies USING (movie_id)
GROUP BY movie_id, movie_name HAVING rating_count >= 20 QUALIFY place <= 100
"""

WEIGHTED_RANKING = f"""
WITH overall AS (
    SELECT coalesce(avg(rating), 0) AS mean FROM {FINITE_RATINGS} SEMI JOIN movies USING (movie_id))
SELECT *,
    row_number() OVER (ORDER BY round(weighted_score, 9) DESC, rating_count DESC, movie_id) AS place
FROM (
    SELECT movie_id, movie_name, count(rating) AS rating_count,
        coalesce(avg(rating), 0) AS rating_average,
        (coalesce(sum(rating), 0) + 20 * (FROM overall)) / (rating_count + 20) AS weighted_score
    FROM movies LEFT JOIN {FINITE_RATINGS} USING (movie_id) GROUP BY movie_id, movie_name)
"""

DAILY_TOP_MOVIES = f"""
SELECT rating_day,
    row_number() OVER (PARTITION BY rating_day ORDER BY count(*) DESC, movie_id) AS place,
    movie_id, count(*) AS rating_count, avg(rating) AS rating_average, movie_name
FROM (SELECT *, rated_at::DATE AS rating_day FROM {DATED_RATINGS}) LEFT JOIN movies USING (movie_id)
GROUP BY rating_day, movie_id, movie_name QUALIFY place <= 10
"""

TRENDING_MOVIES = f"""
SELECT movie_id, count(*) FILTER (age < 7) AS recent_count,
    count(*) FILTER (age >= 7) AS prior_count, recent_count / nullif(prior_count, 0) AS growth,
    avg(rating) FILTER (age < 7) AS recent_average, avg(rating) FILTER (age >= 7) AS prior_average,
    movie_name
FROM (
    SELECT *, (SELECT max(received_at)::DATE FROM ratings) - received_at::DATE AS age FROM {FINITE_RATINGS})
LEFT JOIN movies USING (movie_id)
WHERE age < 14 GROUP BY movie_id, movie_name HAVING recent_count > prior_count
"""

RATING_HISTOGRAM = f"""
SELECT movie_id, if(rating > 10, 11, greatest(floor(rating), -1))::INTEGER AS score_band,
    count(*) AS rating_count, count(*) / sum(count(*)) OVER (PARTITION BY movie_id) AS movie_share
FROM {FINITE_RATINGS} GROUP BY movie_id, score_band
"""

RATING_SPREAD = f"""
SELECT movie_id, count(*) AS rating_count, avg(rating) AS rating_average,
    min(rating) AS rating_min, max(rating) AS rating_max, median(rating) AS rating_median,
    stddev_samp(rating) AS rating_stddev
FROM {FINITE_RATINGS} GROUP BY ALL
"""
