SELECT * FROM $observations
QUALIFY date_of_census = max(date_of_census) OVER (PARTITION BY shelter_id)
