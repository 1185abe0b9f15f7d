-- Each continent's totals, and its mean change less the mean of all such means.
WITH cleaned AS (
    SELECT *, replace(rtrim(change_pct, '%'), '−', '-') AS number,
        CASE WHEN regexp_full_match(number, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(number AS DOUBLE) END AS change
    FROM populations
    WHERE continent IS NOT NULL
)
SELECT continent,
    CAST(coalesce(sum(pop2018), 0) AS BIGINT) AS pop2018,
    CAST(coalesce(sum(pop2019), 0) AS BIGINT) AS pop2019,
    coalesce(sum(change), 0) AS change_sum,
    count(change) AS n_fitted,
    avg(change) - avg(avg(change)) OVER () AS pop_change_factor
FROM cleaned
GROUP BY continent
