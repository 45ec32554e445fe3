WITH days AS (
    SELECT shelter_id, split, label AS y, children_lag_1 AS a, children_lag_7 AS b
    FROM $split_ordered
), fits AS (
    SELECT
        shelter_id, count(*) AS train_rows,
        regr_sxx(a, a) + 1 AS aa, regr_sxx(b, b) + 1 AS bb,
        regr_sxy(a, b) AS ab, regr_sxy(a, y) AS ya, regr_sxy(b, y) AS yb,
        (ya * bb - yb * ab) / (aa * bb - ab * ab) AS lag_1_weight,
        (yb * aa - ya * ab) / (aa * bb - ab * ab) AS lag_7_weight,
        avg(y) - lag_1_weight * avg(a) - lag_7_weight * avg(b) AS intercept
    FROM days WHERE split = 'train' GROUP BY shelter_id
)
SELECT
    shelter_id, train_rows, count(*) AS test_rows, intercept, lag_1_weight, lag_7_weight,
    avg(abs(intercept + lag_1_weight * a + lag_7_weight * b - y)) AS test_mae,
    sqrt(avg(pow(intercept + lag_1_weight * a + lag_7_weight * b - y, 2))) AS test_rmse
FROM fits JOIN days USING (shelter_id)
WHERE split = 'test'
GROUP BY ALL
