WITH ranked AS (
    SELECT
        *,
        min(level) FILTER (split = 'train') OVER whole AS low,
        max(level) FILTER (split = 'train') OVER whole AS high,
        count(*) FILTER (split = 'train') OVER so_far / count(*) FILTER (split = 'train') OVER whole
            AS train_share,
        count(*) FILTER (split = 'test') OVER so_far / count(*) FILTER (split = 'test') OVER whole
            AS test_share
    FROM (SELECT *, round(amount, 6) AS level FROM $input_values)
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY level)
)
SELECT
    feature,
    avg(amount) FILTER (split = 'train') AS train_mean,
    avg(amount) FILTER (split = 'test') AS test_mean,
    count(*) FILTER (level < low OR level > high) AS outside_rows,
    max(abs(train_share - test_share)) AS distance
FROM ranked
WHERE low IS NOT NULL
GROUP BY feature
