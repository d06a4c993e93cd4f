"""Declared schemas and column lists of every table the engine reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

# Snapshot rows as stores send them (mixed-case CSV headers).
LISTINGS_SOURCE = T.StructType([
    T.StructField("Item_Identifier", T.StringType()),
    T.StructField("Item_Weight", T.DoubleType()),
    T.StructField("Item_Fat_Content", T.StringType()),
    T.StructField("Item_Visibility", T.DoubleType()),
    T.StructField("Item_Type", T.StringType()),
    T.StructField("Item_MRP", T.DoubleType()),
    T.StructField("Outlet_Identifier", T.StringType()),
    T.StructField("Outlet_Establishment_Year", T.IntegerType()),
    T.StructField("Outlet_Size", T.StringType()),
    T.StructField("Outlet_Location_Type", T.StringType()),
    T.StructField("Outlet_Type", T.StringType()),
    T.StructField("Item_Outlet_Sales", T.DoubleType()),
    T.StructField("source_file", T.StringType()),
])

# The raw and clean listing tables: lower-case names, same order and types.
RAW = T.StructType([T.StructField(f.name.lower(), f.dataType) for f in LISTINGS_SOURCE.fields])
RAW_COLUMNS = [f.name for f in RAW.fields]
DATA_COLUMNS = RAW_COLUMNS[:-1]  # everything but source_file
NUMERIC_COLUMNS = ["item_weight", "item_visibility", "item_mrp",
                   "outlet_establishment_year", "item_outlet_sales"]
LABEL_COLUMNS = ["item_fat_content", "item_type", "outlet_size",
                 "outlet_location_type", "outlet_type"]

LISTING_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("outlet_identifier", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("declared_rows", T.LongType()),
])

LISTING_CHANGES = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("op", T.StringType()),
    T.StructField("item_identifier", T.StringType()),
    T.StructField("outlet_identifier", T.StringType()),
    T.StructField("item_mrp", T.DoubleType()),
    T.StructField("item_visibility", T.DoubleType()),
])
CHANGE_COLUMNS = [f.name for f in LISTING_CHANGES.fields]

RULE_CATALOG = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("test_name", T.StringType()),
    T.StructField("accepted_values", T.ArrayType(T.StringType())),
    T.StructField("parent_model", T.StringType()),
    T.StructField("parent_column", T.StringType()),
])

STG_COLUMNS = ["item_id", "outlet_id", "item_category", "fat_content", "item_weight_kg",
               "item_shelf_fraction", "item_mrp", "outlet_type", "outlet_size", "outlet_tier",
               "outlet_year_opened", "outlet_age_years"]
DIM_PRODUCT_COLUMNS = ["product_key", "item_id", "item_category", "fat_content",
                       "item_weight_kg", "item_mrp", "price_tier"]
DIM_OUTLET_COLUMNS = ["outlet_key", "outlet_id", "outlet_type", "outlet_size", "outlet_tier",
                      "outlet_year_opened", "outlet_age_years", "outlet_type_rank"]
FACT_COLUMNS = ["fact_key", "product_key", "outlet_key", "item_id", "outlet_id", "price_tier",
                "outlet_type_rank", "item_mrp", "item_shelf_fraction", "item_weight_kg",
                "weighted_revenue_potential"]
