WITH predictions AS $current_predictions,
earlier_days AS (
    SELECT
        p.prediction_id, r.date_of_census AS day,
        first(r.total_children_in_shelter ORDER BY report_id DESC) AS final_count,
        first(r.total_children_in_shelter ORDER BY report_id DESC)
            FILTER (received_at < written_at) AS known_count,
        bool_or(received_at < written_at) AS known
    FROM predictions p
    JOIN census_reports r ON r.shelter_id = p.shelter_id AND r.date_of_census < p.date_of_census
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER back AS final_place, sum(known::INT) OVER back AS known_place
    FROM earlier_days
    WINDOW back AS (PARTITION BY prediction_id ORDER BY day DESC)
), lags AS (
    SELECT
        shelter_id, date_of_census,
        (max(known_count) FILTER (known AND known_place = 1))::DOUBLE AS known_lag_1,
        (max(known_count) FILTER (known AND known_place = 7))::DOUBLE AS known_lag_7,
        (max(final_count) FILTER (final_place = 1))::DOUBLE AS final_lag_1,
        (max(final_count) FILTER (final_place = 7))::DOUBLE AS final_lag_7,
        (count(*) FILTER (final_place <= 7 AND NOT known))::INT AS late_days
    FROM predictions LEFT JOIN numbered USING (prediction_id)
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN known_lag_1 IS NOT DISTINCT FROM final_lag_1
            AND known_lag_7 IS NOT DISTINCT FROM final_lag_7 THEN 'none'
        WHEN late_days > 0 THEN 'late_report'
        ELSE 'correction'
    END AS cause
FROM lags
