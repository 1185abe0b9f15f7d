-- The members of each catalogue model by rising price.
SELECT model, p_partkey, row_number() OVER (PARTITION BY model ORDER BY p_retailprice NULLS LAST, p_partkey) AS place,
    p_retailprice
FROM (SELECT *, unnest(['sorted', 'promo', 'economy', 'least']) AS model FROM part)
WHERE model IN ('sorted', 'least') OR p_type = upper(model)
QUALIFY model <> 'least' OR place = 1
