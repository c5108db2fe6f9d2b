"""Table names shared by multiple jobs."""

FACT = "weather_fact"
LOCATIONS = "location_dim"
CONDITIONS = "weather_condition_dim"
CALENDAR = "date_dim"
STORES = "stores"
RESPONSES = "api_responses"
QUARANTINE = "weather_quarantine"

STAGING_BASE = "staging_weather_fact_base"
PRODUCTION_BASE = "base_prod_weather_fact"
DAILY = "ops_staging_weather_daily"
