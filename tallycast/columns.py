"""Column names and indicator labels shared by the shelter census jobs."""

from tallycast.functions.labels import column_names

SHELTER_ID = "shelter_id"
CITY_ID = "city_id"
CENSUS_DATE = "date_of_census"
JOIN_YEAR = "join_year"
JOIN_QUARTER = "join_quarter"
SHELTER_DATE_KEY = (SHELTER_ID, CENSUS_DATE)

# The five daily head counts. The last one is the forecast target.
COUNT_COLUMNS = (
    "total_adults_in_shelter",
    "single_adult_men_in_shelter",
    "single_adult_women_in_shelter",
    "families_with_children_in_shelter",
    "total_children_in_shelter",
)
COVARIATES = COUNT_COLUMNS[:-1]
CHILDREN = COUNT_COLUMNS[-1]
OBSERVATION_COLUMNS = (SHELTER_ID, CENSUS_DATE, CITY_ID, *COUNT_COLUMNS)

# Position of an observation in the daily feed; pairs that sort higher are newer.
FEED_POSITION_COLUMNS = ("fetch_id", "record_no")

# Lineage of an imported prediction: its log entry and model run.
PREDICTION_LINEAGE_COLUMNS = ("prediction_id", "run_id")

PREDICTED = "predicted_children_in_shelter"
SCORE = "score"

FORECAST_YEAR = "reference_year"
FORECAST_LABEL = "economic_indicator"
FORECAST_VALUE = "forecast_value"
PUBLISHED_ON = "published_on"

# Economic indicators used by the model, and the superset requested by the loader.
MODEL_LABELS = (
    "Metro Personal Income",
    "Metro Real Gross Product",
    "Metro Wage Rate",
    "Natl. Consumer-Price Index",
)
REQUESTED_LABELS = (*MODEL_LABELS, "Natl. Non-Farm Employment")
LABEL_TO_INDICATOR = column_names(MODEL_LABELS)
INDICATORS = tuple(LABEL_TO_INDICATOR.values())
