SELECT f.*
FROM $feed_days f
ANTI JOIN $observations o ON o.shelter_id = f.shelter_id AND o.date_of_census >= f.date_of_census
