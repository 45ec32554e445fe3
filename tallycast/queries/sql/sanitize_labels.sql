WITH labels AS (
    SELECT
        economic_indicator,
        regexp_replace(lower(economic_indicator), '[ ._-]+', '_', 'g') AS column_name,
        count(*) FILTER (yearly) AS yearly_rows,
        count(*) FILTER (NOT yearly) AS quarterly_rows
    FROM (
        SELECT economic_indicator, true AS yearly FROM economic_forecasts
        UNION ALL
        SELECT economic_indicator, false FROM quarterly_forecasts
    )
    WHERE economic_indicator IS NOT NULL
    GROUP BY economic_indicator
)
SELECT *, count(*) OVER (PARTITION BY column_name) > 1 AS collides FROM labels
