SELECT * FROM $observations WHERE date_of_census >= DATE '2025-12-19'
