-- The distinct staffing points with the fitted line.
-- uses: preschool_staff
SELECT x AS teachers, y AS assistants, count(*) AS n,
    (SELECT regr_intercept(y, x) FROM preschool_staff HAVING min(x) < max(x))
        + x * (SELECT regr_slope(y, x) FROM preschool_staff) AS fitted
FROM preschool_staff
GROUP BY x, y
