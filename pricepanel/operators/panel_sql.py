"""Reference SQL (DuckDB dialect) for the cleaned long table and the wide panel.

These statements restate, over the tables ``price_rows`` and
``source_registry``, what ``cleaning.clean_long`` and ``reshape.pivot_wide``
compute.  Tests run them in DuckDB and compare the results with the Spark
operators; they are not used by the operators themselves.
"""

_TOKENS = "('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '')"


def _nulled(col: str) -> str:
    return f"CASE WHEN {col} IN {_TOKENS} THEN NULL ELSE {col} END AS {col}"


PREPARED_RAW_SQL = f"""
SELECT seq, {_nulled('date')}, {_nulled('state')}, {_nulled('market')}, {_nulled('commodity')},
       {_nulled('price')}, {_nulled('unit')}, {_nulled('note')}, source_dataset_id,
       {_nulled('source_file_sha256')}, ingested_at,
       date AS o_date, state AS o_state, market AS o_market, commodity AS o_commodity, price AS o_price,
       source_dataset_id IN (SELECT dataset_id FROM source_registry WHERE dataset_id IS NOT NULL) AS registered
FROM price_rows
"""

RAW_FAILED_CHECKS_SQL = f"""
SELECT *, list_filter([
    CASE WHEN date IS NULL THEN 'date.not_null' END,
    CASE WHEN date IS NOT NULL AND NOT regexp_full_match(date, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') THEN 'date.pattern' END,
    CASE WHEN state IS NULL THEN 'state.not_null' END,
    CASE WHEN market IS NULL THEN 'market.not_null' END,
    CASE WHEN market IS NOT NULL AND market NOT IN ('Retail', 'Wholesale') THEN 'market.allowed' END,
    CASE WHEN commodity IS NULL THEN 'commodity.not_null' END,
    CASE WHEN price IS NOT NULL AND NOT regexp_full_match(price, '[0-9]+(\\.[0-9]+)?') THEN 'price.pattern' END,
    CASE WHEN unit IS NULL THEN 'unit.not_null' END,
    CASE WHEN source_dataset_id IS NOT NULL AND NOT registered THEN 'source_dataset_id.registered' END,
    CASE WHEN source_file_sha256 IS NOT NULL AND NOT regexp_full_match(source_file_sha256, '[0-9a-f]{{64}}') THEN 'source_file_sha256.pattern' END,
    CASE WHEN ingested_at IS NULL THEN 'ingested_at.not_null' END,
    CASE WHEN date IS NOT NULL AND regexp_full_match(date, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
          AND try_strptime(date, '%d-%m-%Y') IS NULL THEN 'date.parse' END
  ], lambda x: x IS NOT NULL) AS failed_checks
FROM ({PREPARED_RAW_SQL})
"""

CLEAN_LONG_SQL = f"""
WITH valid AS (
  SELECT * FROM ({RAW_FAILED_CHECKS_SQL}) WHERE len(failed_checks) = 0
), dedup AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY date, state, commodity, market ORDER BY seq) = 1
), typed AS (
  SELECT CAST(strptime(date, '%d-%m-%Y') AS DATE) AS date, state, market, commodity,
         CAST(price AS DOUBLE) AS price, unit, source_dataset_id, source_file_sha256, ingested_at
  FROM dedup
), fences AS (
  SELECT commodity, market, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3
  FROM typed WHERE price IS NOT NULL GROUP BY commodity, market
)
SELECT t.date, t.state, t.market, t.commodity, t.price, t.unit, t.source_dataset_id,
       t.source_file_sha256, t.ingested_at, t.price IS NULL AS price_missing,
       coalesce(t.price < f.q1 - 3 * (f.q3 - f.q1) OR t.price > f.q3 + 3 * (f.q3 - f.q1), false) AS price_outlier,
       CASE t.market WHEN 'Wholesale' THEN t.price / 100.0 WHEN 'Retail' THEN t.price / 1.0 END AS price_normalized
FROM typed t LEFT JOIN fences f ON t.commodity = f.commodity AND t.market = f.market
"""


def pivot_sql(long_sql: str) -> str:
    """Wide panel over any long-table statement."""
    return f"""
SELECT state, commodity, date, retail_price, wholesale_price,
       CASE WHEN wholesale_price <> 0 THEN (retail_price - wholesale_price) / wholesale_price END AS margin_pct
FROM (
  SELECT state, commodity, date,
         max(CASE WHEN market = 'Retail' THEN price_normalized END) AS retail_price,
         max(CASE WHEN market = 'Wholesale' THEN price_normalized END) AS wholesale_price
  FROM ({long_sql}) WHERE price_normalized IS NOT NULL
  GROUP BY state, commodity, date
)
"""


PIVOT_WIDE_SQL = pivot_sql(CLEAN_LONG_SQL)


def over_wide(select_sql: str) -> str:
    """A statement reading a CTE named ``wide`` holding the wide panel."""
    return f"WITH wide AS ({PIVOT_WIDE_SQL})\n{select_sql}"


def over_long(select_sql: str) -> str:
    return f"WITH long AS ({CLEAN_LONG_SQL})\n{select_sql}"


# ------------------------------------------------------------ raw-row steps

DEDUP_KEEP_FIRST_SQL = """
SELECT * FROM price_rows
QUALIFY row_number() OVER (PARTITION BY date, state, commodity, market ORDER BY seq) = 1
"""

PARSE_DATES_SQL = """
SELECT seq, date AS date_text, CAST(try_strptime(date, '%d-%m-%Y') AS DATE) AS date
FROM price_rows
WHERE regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND try_strptime(date, '%d-%m-%Y') IS NOT NULL
"""

COERCE_PRICE_SQL = f"""
SELECT seq, price AS price_text,
       CASE WHEN price IS NULL OR price IN {_TOKENS} THEN NULL ELSE CAST(price AS DOUBLE) END AS price
FROM price_rows
WHERE price IS NULL OR price IN {_TOKENS} OR regexp_full_match(price, '[0-9]+(\\.[0-9]+)?')
"""

VALIDATE_UNIQUE_KEY_SQL = """
SELECT date, state, commodity, market, count(*) AS n FROM price_rows
GROUP BY date, state, commodity, market HAVING count(*) > 1
"""

RAW_QUARANTINE_SQL = f"""
SELECT seq, o_date AS date, o_state AS state, o_market AS market, o_commodity AS commodity,
       o_price AS price, source_dataset_id, failed_checks
FROM ({RAW_FAILED_CHECKS_SQL}) WHERE len(failed_checks) > 0
"""

# ------------------------------------------------------------- long table

FLAG_MISSING_SQL = over_long("SELECT date, state, commodity, market, price, price_missing FROM long")

NORMALIZE_UNITS_SQL = over_long("SELECT date, state, commodity, market, price, price_normalized FROM long")

FLAG_OUTLIERS_SQL = over_long("""
SELECT l.date, l.state, l.commodity, l.market, l.price, f.q1, f.q3, l.price_outlier
FROM long l LEFT JOIN (
  SELECT commodity, market, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3
  FROM long WHERE price IS NOT NULL GROUP BY commodity, market) f
ON l.commodity = f.commodity AND l.market = f.market
""")

QUALITY_BY_GROUP_SQL = over_long("""
SELECT commodity, market, count(*) AS rows, count_if(price_missing) AS missing,
       count_if(price_outlier) AS outliers, min(price) AS price_min, max(price) AS price_max,
       avg(price) AS price_mean, count_if(price_missing) / count(*) AS missing_rate
FROM long GROUP BY commodity, market
""")

QUALITY_LONG_SQL = over_long("""
SELECT count(*) AS total_rows, count(DISTINCT state) AS distinct_states,
       count(DISTINCT commodity) AS distinct_commodities, count(DISTINCT date) AS distinct_dates,
       min(date) AS date_min, max(date) AS date_max, count_if(price_missing) AS total_missing_price,
       count_if(price_outlier) AS total_outliers_flagged
FROM long
""")

# -------------------------------------------------------------- wide panel

MARGIN_SQL = over_wide("SELECT state, commodity, date, margin_pct FROM wide")

QUALITY_WIDE_SQL = over_wide("""
SELECT count(*) AS total_rows, count_if(retail_price IS NULL) AS rows_missing_retail,
       count_if(wholesale_price IS NULL) AS rows_missing_wholesale,
       count_if(retail_price IS NOT NULL AND wholesale_price IS NOT NULL) AS rows_with_both_prices
FROM wide
""")


def summary_by_sql(group: str) -> str:
    return over_wide(f"""
SELECT {group}, count(*) AS count, avg(margin_pct) AS mean, quantile_cont(margin_pct, 0.5) AS median,
       stddev_samp(margin_pct) AS std
FROM wide WHERE margin_pct IS NOT NULL GROUP BY {group}
ORDER BY median DESC, {group}
""")


SUMMARY_BY_STATE_SQL = summary_by_sql("state")
SUMMARY_BY_COMMODITY_SQL = summary_by_sql("commodity")

OVERALL_SUMMARY_SQL = over_wide("""
SELECT count(margin_pct) AS n_obs, avg(margin_pct) AS mean_margin,
       quantile_cont(margin_pct, 0.5) AS median_margin
FROM wide
""")

PRICE_CORRELATION_SQL = over_wide("""
SELECT count(*) AS n_pairs,
       CASE WHEN count(*) >= 2 AND stddev_samp(retail_price) > 0 AND stddev_samp(wholesale_price) > 0
            THEN covar_samp(retail_price, wholesale_price)
                 / (stddev_samp(retail_price) * stddev_samp(wholesale_price)) END AS pearson_r
FROM wide WHERE retail_price IS NOT NULL AND wholesale_price IS NOT NULL
""")

SHAPE_MOMENTS_SQL = over_wide("""
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND avg(power(x - mu, 2)) > 0
            THEN avg(power(x - mu, 3)) / power(avg(power(x - mu, 2)), 1.5) END AS skewness,
       CASE WHEN count(*) >= 2 AND avg(power(x - mu, 2)) > 0
            THEN avg(power(x - mu, 4)) / power(avg(power(x - mu, 2)), 2) - 3 END AS excess_kurtosis
FROM (SELECT margin_pct AS x, avg(margin_pct) OVER () AS mu FROM wide WHERE margin_pct IS NOT NULL)
""")

CELL_MEDIANS_CTE = """
, cells AS (SELECT state, commodity, quantile_cont(margin_pct, 0.5) AS median_margin, count(*) AS n
          FROM wide WHERE margin_pct IS NOT NULL GROUP BY state, commodity)
"""

CELL_MEDIANS_SQL = over_wide(f"{CELL_MEDIANS_CTE} SELECT * FROM cells")

WEIGHTED_STATE_RANKING_SQL = over_wide(f"""
{CELL_MEDIANS_CTE}
SELECT state, sum(median_margin * n) / sum(n) AS weighted_median, sum(n) AS total_n
FROM cells GROUP BY state ORDER BY weighted_median DESC, state
""")

PERCENTILE_CAP_SQL = over_wide(f"""
{CELL_MEDIANS_CTE}
SELECT coalesce(quantile_cont(median_margin, 0.95), 1.0) AS cap, count(median_margin) AS n_cells FROM cells
""")

MARGIN_HISTOGRAM_SQL = over_wide("""
, m AS (SELECT margin_pct AS x FROM wide WHERE margin_pct IS NOT NULL),
  b AS (SELECT min(x) AS lo, max(x) AS hi FROM m),
  binned AS (
    SELECT CAST(CASE WHEN hi = lo THEN 1 ELSE least(floor((x - lo) / ((hi - lo) / 60)) + 1, 60) END AS BIGINT) AS bin,
           lo, hi
    FROM m, b)
SELECT bin, lo + (bin - 1) * ((hi - lo) / 60) AS bin_low,
       CASE WHEN hi = lo THEN hi ELSE lo + bin * ((hi - lo) / 60) END AS bin_high, count(*) AS count
FROM binned GROUP BY bin, lo, hi ORDER BY bin
""".replace(", m AS", "SELECT * FROM (WITH m AS", 1).rstrip() + ")")

CROSS_STATE_DISPERSION_SQL = over_wide("""
, med AS (SELECT commodity, strftime(date, '%Y-%m') AS year_month, state,
                 quantile_cont(wholesale_price, 0.5) AS med
          FROM wide WHERE wholesale_price IS NOT NULL GROUP BY ALL)
SELECT commodity, year_month, count(*) AS n_states,
       CASE WHEN avg(med) <> 0 THEN stddev_samp(med) / avg(med) END AS cv_across_states
FROM med GROUP BY commodity, year_month
""".replace(", med AS", "SELECT * FROM (WITH med AS", 1).rstrip() + ")")

PCT_CHANGE_SQL = over_wide("""
SELECT state, commodity, date, wholesale_price,
       CASE WHEN prev <> 0 THEN wholesale_price / prev END - 1 AS pct_change
FROM (SELECT state, commodity, date, wholesale_price,
             lag(wholesale_price) OVER (PARTITION BY state, commodity ORDER BY date) AS prev
      FROM wide WHERE wholesale_price IS NOT NULL)
WHERE prev IS NOT NULL
""")

MID_RANKS_SQL = over_wide("""
SELECT state, commodity, date, margin_pct,
       rank() OVER (PARTITION BY commodity ORDER BY margin_pct)
         + (count(*) OVER (PARTITION BY commodity, margin_pct) - 1) / 2.0 AS mid_rank
FROM wide WHERE margin_pct IS NOT NULL
""")

GROUP_PAIRS_SQL = over_wide("""
SELECT a.commodity, a.state AS state_a, b.state AS state_b, a.n AS n_a, b.n AS n_b
FROM (SELECT commodity, state, count(*) AS n FROM wide WHERE margin_pct IS NOT NULL GROUP BY ALL) a
JOIN (SELECT commodity, state, count(*) AS n FROM wide WHERE margin_pct IS NOT NULL GROUP BY ALL) b
  ON a.commodity = b.commodity AND a.state < b.state
""")

RANK_EFFECT_SIZE_SQL = over_wide("""
SELECT commodity, CAST(n AS BIGINT) AS n, CAST(k AS BIGINT) AS k_states,
       CASE WHEN n > k AND h IS NOT NULL THEN (h - k + 1) / (n - k) END AS epsilon_squared
FROM (
  SELECT g.commodity, g.n, g.k,
         CASE WHEN g.k >= 2 AND 1 - t.ties / (g.n * g.n * g.n - g.n) > 0
              THEN (12.0 / (g.n * (g.n + 1)) * g.s - 3 * (g.n + 1)) / (1 - t.ties / (g.n * g.n * g.n - g.n)) END AS h
  FROM (SELECT commodity, sum(r * r / c) AS s, CAST(sum(c) AS DOUBLE) AS n, CAST(count(*) AS DOUBLE) AS k
        FROM (SELECT commodity, state, sum(mr) AS r, count(*) AS c
              FROM (SELECT commodity, state,
                           rank() OVER (PARTITION BY commodity ORDER BY margin_pct)
                             + (count(*) OVER (PARTITION BY commodity, margin_pct) - 1) / 2.0 AS mr
                    FROM wide WHERE margin_pct IS NOT NULL)
              GROUP BY commodity, state)
        GROUP BY commodity) g
  JOIN (SELECT commodity, sum(power(CAST(c AS DOUBLE), 3) - c) AS ties
        FROM (SELECT commodity, margin_pct, count(*) AS c FROM wide WHERE margin_pct IS NOT NULL GROUP BY ALL)
        GROUP BY commodity) t ON g.commodity = t.commodity)
""")

BOXPLOT_STATS_SQL = over_wide("""
SELECT * FROM (
WITH u AS (SELECT 'state' AS dimension, state AS "group", margin_pct AS x FROM wide WHERE margin_pct IS NOT NULL
           UNION ALL
           SELECT 'commodity', commodity, margin_pct FROM wide WHERE margin_pct IS NOT NULL),
q AS (SELECT dimension, "group", count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM u GROUP BY ALL),
w AS (SELECT q.dimension, q."group", q.n, q.q1, q.median, q.q3,
             min(u.x) FILTER (WHERE u.x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
             max(u.x) FILTER (WHERE u.x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high
      FROM q JOIN u ON q.dimension = u.dimension AND q."group" = u."group"
      GROUP BY q.dimension, q."group", q.n, q.q1, q.median, q.q3)
SELECT w.dimension, w."group", w.n, w.q1, w.median, w.q3, w.whisker_low, w.whisker_high,
       count_if(u.x < w.whisker_low OR u.x > w.whisker_high) AS n_outside
FROM w JOIN u ON w.dimension = u.dimension AND w."group" = u."group"
GROUP BY ALL)
""")

# ------------------------------------------------------------ star schema

# Ids are ranks of the names in the wide panel, and the view is that panel with calendar fields.
STAR_CTES = """
, ranked AS (SELECT *, dense_rank() OVER (ORDER BY state) AS state_id,
                    dense_rank() OVER (ORDER BY commodity) AS commodity_id,
                    CAST(date_part('year', date) AS BIGINT) AS year, CAST(date_part('month', date) AS BIGINT) AS month,
                    left(CAST(date AS VARCHAR), 7) AS year_month FROM wide),
  dim_state AS (SELECT state_id, state FROM ranked GROUP BY ALL),
  dim_commodity AS (SELECT commodity_id, commodity FROM ranked GROUP BY ALL),
  dim_date AS (SELECT date, year, month, year_month FROM ranked GROUP BY ALL),
  fact_price AS (SELECT date, state_id, commodity_id, retail_price, wholesale_price, margin_pct FROM ranked),
  fact_price_view AS (SELECT date, year, month, year_month, state, commodity, retail_price, wholesale_price, margin_pct
                      FROM ranked)
"""


def over_star(select_sql: str) -> str:
    return over_wide(STAR_CTES + select_sql)


DIM_STATE_SQL = over_star("SELECT * FROM dim_state")
DIM_COMMODITY_SQL = over_star("SELECT * FROM dim_commodity")
DIM_DATE_SQL = over_star("SELECT * FROM dim_date")
FACT_PRICE_SQL = over_star("SELECT * FROM fact_price")
FACT_PRICE_VIEW_SQL = over_star("SELECT * FROM fact_price_view")

WAREHOUSE_COUNTS_SQL = over_star("""
SELECT 'dim_state' AS table_name, count(*) AS row_count FROM dim_state
UNION ALL SELECT 'dim_commodity', count(*) FROM dim_commodity
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'fact_price', count(*) FROM fact_price
""")

BUILD_WAREHOUSE_SQL = over_star("""
SELECT 'dim_state' AS table_name, count(*) AS row_count FROM dim_state
UNION ALL SELECT 'dim_commodity', count(*) FROM dim_commodity
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'fact_price', count(*) FROM fact_price
UNION ALL SELECT 'fact_price_view', count(*) FROM fact_price_view
""")

FILTER_OPTIONS_SQL = over_star("""
SELECT (SELECT list(state ORDER BY state) FROM dim_state) AS states,
       (SELECT list(commodity ORDER BY commodity) FROM dim_commodity) AS commodities,
       (SELECT min(date) FROM dim_date) AS date_min, (SELECT max(date) FROM dim_date) AS date_max
""")

FILTER_FACT_SQL = over_star("""
, top_states AS (SELECT state FROM fact_price_view GROUP BY state ORDER BY count(*) DESC, state LIMIT 3)
SELECT state, commodity, date, retail_price, wholesale_price, margin_pct FROM fact_price_view
WHERE state IN (SELECT state FROM top_states) AND commodity IN ('Onion (Red)', 'Wheat Grain')
  AND date BETWEEN DATE '2019-01-01' AND DATE '2020-12-31'
""".replace("\n, top_states", ", top_states"))

ANSWER_DASHBOARD_REQUESTS_SQL = over_star("""
SELECT r.request_id, v.state, v.commodity, v.date, v.retail_price, v.wholesale_price, v.margin_pct
FROM dashboard_requests r JOIN fact_price_view v
  ON list_contains(r.states, v.state) AND list_contains(r.commodities, v.commodity)
 AND v.date >= r.date_start AND v.date <= r.date_end
""")
