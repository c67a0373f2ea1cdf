"""Reference SQL (DuckDB dialect) for the operators of ``dynamics``, over ``price_rows`` and ``source_registry``."""

from pricepanel.operators.panel_sql import over_wide

SHOCK_EVENT_STUDY_SQL = over_wide("""
, med AS (SELECT commodity, date_trunc('month', date) AS month, state, median(wholesale_price) AS med
          FROM wide WHERE wholesale_price IS NOT NULL GROUP BY ALL),
months AS (SELECT commodity, month, median(med) AS level, CASE WHEN avg(med) <> 0 THEN stddev_samp(med) / avg(med) END AS cv
           FROM med GROUP BY ALL),
shocks AS (SELECT m.commodity, m.month FROM months m JOIN months p
           ON p.commodity = m.commodity AND p.month < m.month AND p.month >= m.month - INTERVAL 12 MONTH
           GROUP BY m.commodity, m.month, m.level HAVING m.level > 1.5 * avg(p.level)),
starts AS (SELECT * FROM shocks s WHERE NOT EXISTS (
           SELECT 1 FROM shocks p WHERE p.commodity = s.commodity AND p.month = s.month - INTERVAL 1 MONTH))
SELECT s.commodity, o.k AS month_offset, count(m.cv) AS n_shocks, avg(m.cv) AS mean_cv
FROM starts s CROSS JOIN (SELECT unnest(range(-6, 7)) AS k) o
LEFT JOIN months m ON m.commodity = s.commodity AND m.month = s.month + to_months(CAST(o.k AS INTEGER))
GROUP BY ALL
""".strip())

PRICE_PASS_THROUGH_SQL = over_wide("""
, monthly AS (SELECT state, commodity, date_trunc('month', date) AS month, median(retail_price) AS r, median(wholesale_price) AS w
              FROM wide WHERE retail_price IS NOT NULL AND wholesale_price IS NOT NULL GROUP BY ALL),
steps AS (SELECT state, commodity, r - lag(r) OVER s AS dr, w - lag(w) OVER s AS dw
          FROM monthly WINDOW s AS (PARTITION BY state, commodity ORDER BY month))
SELECT state, commodity, count(*) FILTER (dw > 0) AS n_rises, count(*) FILTER (dw < 0) AS n_falls,
       sum(dr) FILTER (dw > 0) / sum(dw) FILTER (dw > 0) AS pass_through_rise,
       sum(dr) FILTER (dw < 0) / sum(dw) FILTER (dw < 0) AS pass_through_fall
FROM steps GROUP BY state, commodity
""".strip())

MARKUP_BREAKS_SQL = over_wide("""
, monthly AS (SELECT state, strftime(date, '%Y-%m') AS month, median(margin_pct) AS m
              FROM wide WHERE margin_pct IS NOT NULL GROUP BY ALL),
numbered AS (SELECT *, row_number() OVER (PARTITION BY state ORDER BY month) AS i, count(*) OVER (PARTITION BY state) AS n FROM monthly),
splits AS (SELECT b.state, b.n, b.month, avg(x.m) FILTER (x.i < b.i) AS before, avg(x.m) FILTER (x.i >= b.i) AS after,
                  var_pop(x.m) FILTER (x.i < b.i) * (b.i - 1) + var_pop(x.m) FILTER (x.i >= b.i) * (b.n - b.i + 1) AS rest, var_pop(x.m) * b.n AS total
           FROM numbered b JOIN numbered x ON x.state = b.state
           WHERE b.i > 12 AND b.n - b.i >= 11 GROUP BY b.state, b.n, b.month, b.i)
SELECT state, n AS n_months, CASE WHEN total > 0 THEN month END AS break_month, CASE WHEN total > 0 THEN before END AS mean_before,
       CASE WHEN total > 0 THEN after END AS mean_after, CASE WHEN total > 0 THEN 1 - rest / total END AS explained
FROM splits QUALIFY row_number() OVER (PARTITION BY state ORDER BY rest, month) = 1
""".strip())

PREMIUM_DRIVERS_SQL = over_wide("""
, excesses AS (SELECT state, commodity, margin_pct - median(margin_pct) OVER (PARTITION BY commodity, date_trunc('month', date)) AS e
               FROM wide WHERE margin_pct IS NOT NULL),
states AS (SELECT state, median(e) AS state_premium FROM excesses GROUP BY state)
SELECT state, commodity, count(*) AS n, median(e) AS premium, avg(CASE WHEN e > 1e-9 THEN 1.0 ELSE 0.0 END) AS share_above, any_value(state_premium) AS state_premium
FROM excesses JOIN states USING (state) GROUP BY state, commodity
""".strip())
