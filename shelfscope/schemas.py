"""Schemas shared by readers, operators and writers, as ``name: Spark SQL type``."""

from collections.abc import Mapping

LISTING_FIELDS = (
    "title",
    "name",
    "product_current_price",
    "product_old_price",
    "product_discount",
    "product_url",
    "product_image_url",
    "product_seller",
    "product_availability",
    "product_category",
    "product_subcategory",
    "product_unit",
    "product_weight",
    "scraping_time",
    "timestamp_timezone",
    "product_brand",
    "product_ram",
    "product_storage",
)

PRODUCT_COLUMNS = {
    "product_name": "string",
    "product_url": "string",
    "product_image_url": "string",
    "product_seller": "string",
    "product_category": "string",
    "product_subcategory": "string",
    "product_brand": "string",
    "product_ram": "string",
    "product_storage": "string",
    "product_measuring_unit": "string",
    "timestamp_timezone": "string",
    "product_current_price": "double",
    "product_old_price": "double",
    "product_discount_amount": "double",
    "product_discount_percentage": "double",
    "product_weight": "double",
    "product_count": "double",
    "product_has_discount": "int",
    "product_availability": "int",
    "product_has_image_url": "int",
    "product_has_ram": "int",
    "product_has_storage": "int",
    "product_is_platform_seller": "boolean",
}

CALENDAR_COLUMNS = {
    "date_id": "bigint",
    "date": "date",
    "day": "int",
    "year": "int",
    "month": "int",
    "quarter": "int",
    "month_name": "string",
    "day_name": "string",
    "day_of_week": "int",
    "day_of_year": "int",
    "week_of_year": "int",
    "is_weekend": "boolean",
    "is_holyday": "int",
    "holyday_name": "string",
    "is_workday": "boolean",
    "is_leap_year": "boolean",
    "is_month_start": "boolean",
    "is_month_end": "boolean",
    "is_quarter_start": "boolean",
    "is_quarter_end": "boolean",
    "is_year_start": "boolean",
    "is_year_end": "boolean",
    "is_week_start": "boolean",
    "is_week_end": "boolean",
    "season": "string",
    "is_winter": "boolean",
    "is_spring": "boolean",
    "is_summer": "boolean",
    "is_autumn": "boolean",
}

TIME_COLUMNS = {
    "time_id": "int",
    "time_12": "string",
    "time_24": "string",
    "hour_12": "int",
    "hour_24": "int",
    "minute": "int",
    "second": "int",
    "meridiem": "string",
    "is_am": "boolean",
    "is_pm": "boolean",
    "part_of_day": "string",
    "is_morning": "boolean",
    "is_afternoon": "boolean",
    "is_evening": "boolean",
    "is_night": "boolean",
    "is_noon": "boolean",
    "is_midnight": "boolean",
    "is_midday": "boolean",
}

STAGING_COLUMNS = PRODUCT_COLUMNS | CALENDAR_COLUMNS | TIME_COLUMNS
# Load reports include all product columns plus the main date and time attributes.
LOAD_REPORT_COLUMNS = (
    *PRODUCT_COLUMNS,
    *("date_id", "date", "is_weekend", "is_holyday", "holyday_name", "season"),
    *("time_id", "hour_24", "part_of_day"),
)


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


TABLE_SCHEMAS = {
    "raw_listings": (
        f"listing_id bigint, seller string, datetimezone timestamp_ntz, {to_ddl(dict.fromkeys(LISTING_FIELDS, 'string'))}"
    ),
    "listing_messages": "message_id bigint, message_key binary, message_value binary, broker_time timestamp_ntz",
    "feed_files": (
        "file_id bigint, feed string, file_path string, file_format string, landed_at timestamp_ntz, content string"
    ),
    "staged_listings": f"row_id bigint, loaded_at timestamp_ntz, {to_ddl(STAGING_COLUMNS)}",
    "landed_payloads": (
        "fetch_id bigint, feed string, url string, kind string, http_status int, fetched_at timestamp_ntz, body string"
    ),
    "storefront_products": (
        "snapshot_id bigint, feed string, shop_url string, fetched_at timestamp_ntz, "
        "collection struct<handle: string, title: string, products_count: int>, handle string, title string, "
        "vendor string, product_type string, body_html string, tags array<string>, images array<string>, "
        "variants array<struct<id: bigint, title: string, price: string, compare_at_price: string, "
        "available: boolean, grams: int, sku: string, featured_image: string>>"
    ),
    "category_nodes": (
        "entry_id bigint, feed string, category_id string, category_name string, parent_category string, "
        "category_url string, scraped_at timestamp_ntz"
    ),
    "url_worklist": (
        "entry_id bigint, feed string, url string, category string, status string, error string, source string, "
        "logged_at timestamp_ntz"
    ),
    "prediction_cache": "entry_id bigint, target_field string, input_key string, predicted_value string",
    "seller_profiles": (
        "feed string, site_url string, price_strategy string, availability_strategy string, image_handling string, "
        "brand_strategy string, dedup_key string, keep_row_seller boolean, minor_units boolean"
    ),
    "taxonomy_rules": "rule_id bigint, kind string, pattern string, label string",
    "holiday_calendar": "holiday_id bigint, holiday_date date, holiday_name string, holiday_type string",
}
