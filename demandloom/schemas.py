"""Column names and explicit schemas. The library never uses schema inference."""

# A series is one brand in one region; the panel holds one row per series and month.
SERIES_KEY = ["brand", "region"]
PANEL_KEY = ["date", *SERIES_KEY]

PANEL_TYPES = {
    "date": "date",
    "brand": "string",
    "region": "string",
    "sales": "bigint",
    "price_avg": "bigint",
    "promotion": "int",
    "is_holiday_month": "int",
    "competitor_discount": "string",
}
PANEL_COLUMNS = list(PANEL_TYPES)
PANEL_VALUES = [name for name in PANEL_COLUMNS if name not in PANEL_KEY]
PANEL_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in PANEL_TYPES.items())

# Tree model features, in the field order of a scoring request.
MODEL_INPUTS = [
    "brand_code",
    "region_code",
    "comp_disc_code",
    "price_avg",
    "promotion",
    "is_holiday_month",
    "month",
    "quarter",
    "year",
    "is_year_end",
    "is_q1",
    "lag_1",
    "lag_3",
    "lag_12",
    "rolling_mean_3",
    "rolling_mean_6",
    "rolling_std_3",
]
FEATURE_TABLE_COLUMNS = PANEL_COLUMNS + [
    name for name in MODEL_INPUTS if name not in PANEL_TYPES
]

# Timestamps are UTC stored as timestamp_ntz, so results do not depend on the session time zone.
TABLE_SCHEMAS = {
    "monthly_demand": PANEL_SCHEMA,
    "recent_demand": PANEL_SCHEMA,
    "demand_files": "file_id bigint, received_at timestamp_ntz, declared_rows int, content string",
    "demand_updates": f"update_id bigint, received_at timestamp_ntz, {PANEL_SCHEMA}",
    "forecast_log": (
        "forecast_id bigint, issued_at timestamp_ntz, model string, date date, brand string, "
        "region string, predicted double, lower_95 double, upper_95 double"
    ),
    "scoring_requests": (
        "request_id bigint, received_at timestamp_ntz, caller string, content_type string, "
        "body string"
    ),
    "endpoint_log": (
        "call_id bigint, called_at timestamp_ntz, endpoint string, status int, latency_ms int"
    ),
    "metric_files": "run_id bigint, finished_at timestamp_ntz, content string",
    "forecast_lookups": "lookup_id bigint, asked_at timestamp_ntz, question string",
    "saved_filters": (
        "filter_id bigint, brands array<string>, regions array<string>, year_from int, year_to int"
    ),
    "region_catalog": "region string, area string, demand_factor double",
    "brand_catalog": (
        "brand string, tier string, base_units int, unit_margin bigint, "
        "season_factors array<double>"
    ),
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_quantity double, l_extendedprice double",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz",
    "part": "p_partkey bigint, p_brand string",
    "customer": "c_custkey bigint, c_nationkey int",
    "nation": "n_nationkey int, n_regionkey int",
    "region": "r_regionkey int, r_name string",
}

# Deduplication keys per table: rows with the same key are duplicates.
DEDUP_KEYS = {
    "monthly_demand": PANEL_KEY,
    "recent_demand": PANEL_KEY,
    "demand_files": ["file_id"],
    "demand_updates": ["update_id"],
    "forecast_log": ["forecast_id"],
    "scoring_requests": ["request_id"],
    "endpoint_log": ["call_id"],
    "forecast_lookups": ["lookup_id"],
}
