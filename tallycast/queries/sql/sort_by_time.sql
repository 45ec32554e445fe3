SELECT *, (row_number() OVER (PARTITION BY shelter_id ORDER BY date_of_census) - 1)::INT AS position
FROM $observations
