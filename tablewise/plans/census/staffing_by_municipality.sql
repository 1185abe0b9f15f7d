-- The staffing correlation and line of every town.
-- uses: preschool_staff
SELECT municipio, count(*) AS n,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x_rank, y_rank) END AS spearman,
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN min(x) = max(x) THEN NULL WHEN min(y) = max(y) THEN 1 ELSE regr_r2(y, x) END AS r2
FROM (
    SELECT *,
        rank() OVER (PARTITION BY municipio ORDER BY x) + (count(*) OVER (PARTITION BY municipio, x) - 1) / 2 AS x_rank,
        rank() OVER (PARTITION BY municipio ORDER BY y) + (count(*) OVER (PARTITION BY municipio, y) - 1) / 2 AS y_rank
    FROM preschool_staff
)
GROUP BY municipio
