"""Reference SQL (DuckDB dialect) stating what each query returns, for testing.

The tables are expected as views named after them (listings, listing_files,
listing_changes, rule_catalog). Each query is written independently of the
Spark code: windows with row_number() for "first row per key", integer
arithmetic for exact rounding of averages, and plain joins for lookups.
Timestamps are compared in UTC.
"""

from __future__ import annotations

from storeshelf import schema
from storeshelf.functions.values import MISSING_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _raw_select() -> str:
    cols = []
    for f in schema.LISTINGS_SOURCE.fields:
        name = f.name.lower()
        t = f.dataType.typeName()
        if t == "string":
            cols.append(f'CASE WHEN "{f.name}" IN ({_TOKENS}) THEN NULL ELSE "{f.name}" END AS {name}')
        elif t == "double":
            cols.append(f'CASE WHEN isnan("{f.name}") THEN NULL ELSE "{f.name}" END AS {name}')
        else:
            cols.append(f'"{f.name}" AS {name}')
    return "SELECT " + ", ".join(cols) + " FROM listings"


def _dec(x: str, p: int, s: int) -> str:
    # 15 significant digits first, then s places with halves away from zero.
    return f"CAST(round(TRY_CAST(printf('%.15g', {x}) AS DECIMAL(38,18)), {s}) AS DECIMAL({p},{s}))"


def _avg_rounded(col: str, scale: int) -> str:
    # Mean of a DECIMAL(?, scale) column, rounded to `scale` places exactly (integer arithmetic).
    x = f"CAST(sum({col}) * {10 ** scale} AS HUGEINT)"
    n = f"count({col})"
    return (f"CASE WHEN {n} = 0 THEN NULL ELSE CAST(sign({x}) * ((2 * abs({x}) + {n}) // (2 * {n})) AS DOUBLE)"
            f" / {10 ** scale} END")


def _pct_rounded(num: str, den: str) -> str:
    # 100 * num / den rounded to 1 place, halves away from zero (non-negative inputs).
    x = f"CAST(({num}) AS HUGEINT) * 1000"
    return f"CASE WHEN ({den}) = 0 THEN NULL ELSE CAST((2 * {x} + ({den})) // (2 * ({den})) AS DOUBLE) / 10 END"


LAYERS = f"""
raw AS ({_raw_select()}),
item_stats AS (
  SELECT item_type, median(item_weight) AS med_w,
         avg(CASE WHEN item_visibility > 0 THEN item_visibility END) AS pos_mean
  FROM raw WHERE item_type IS NOT NULL GROUP BY item_type),
size_counts AS (
  SELECT outlet_type, outlet_size, count(*) AS n FROM raw
  WHERE outlet_type IS NOT NULL AND outlet_size IS NOT NULL GROUP BY outlet_type, outlet_size),
size_mode AS (
  SELECT outlet_type, outlet_size AS mode_size FROM (
    SELECT *, row_number() OVER (PARTITION BY outlet_type ORDER BY n DESC, outlet_size) AS rn
    FROM size_counts) WHERE rn = 1),
clean AS (
  SELECT r.item_identifier,
         COALESCE(r.item_weight, s.med_w) AS item_weight,
         CASE r.item_fat_content WHEN 'LF' THEN 'Low Fat' WHEN 'low fat' THEN 'Low Fat'
              WHEN 'reg' THEN 'Regular' ELSE r.item_fat_content END AS item_fat_content,
         CASE WHEN r.item_type IS NULL AND NOT (r.item_visibility > 0) THEN NULL
              WHEN r.item_visibility = 0 THEN s.pos_mean ELSE r.item_visibility END AS item_visibility,
         r.item_type, r.item_mrp, r.outlet_identifier, r.outlet_establishment_year,
         COALESCE(r.outlet_size, m.mode_size, 'N/A') AS outlet_size,
         r.outlet_location_type, r.outlet_type, r.item_outlet_sales, r.source_file
  FROM raw r LEFT JOIN item_stats s ON r.item_type = s.item_type
             LEFT JOIN size_mode m ON r.outlet_type = m.outlet_type),
staged AS (
  SELECT item_identifier AS item_id, outlet_identifier AS outlet_id, item_type AS item_category,
         item_fat_content AS fat_content, {_dec('item_weight', 12, 3)} AS item_weight_kg,
         {_dec('item_visibility', 9, 4)} AS item_shelf_fraction, {_dec('item_mrp', 12, 2)} AS item_mrp,
         outlet_type, outlet_size, outlet_location_type AS outlet_tier,
         outlet_establishment_year AS outlet_year_opened,
         CAST(2025 - outlet_establishment_year AS INTEGER) AS outlet_age_years
  FROM clean),
dim_product AS (
  SELECT md5(item_id) AS product_key, item_id, item_category, fat_content, item_weight_kg, item_mrp,
         CASE WHEN item_mrp < 70 THEN 'Budget' WHEN item_mrp < 140 THEN 'Mid-Range' ELSE 'Premium' END
           AS price_tier
  FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY outlet_id NULLS LAST,
          item_category NULLS LAST, fat_content NULLS LAST, item_weight_kg NULLS LAST,
          item_mrp NULLS LAST) AS rn FROM staged) WHERE rn = 1),
dim_outlet AS (
  SELECT md5(outlet_id) AS outlet_key, outlet_id, outlet_type, outlet_size, outlet_tier,
         outlet_year_opened, outlet_age_years,
         CASE outlet_type WHEN 'Grocery Store' THEN 1 WHEN 'Supermarket Type1' THEN 2
              WHEN 'Supermarket Type2' THEN 3 WHEN 'Supermarket Type3' THEN 4 ELSE 0 END AS outlet_type_rank
  FROM (SELECT *, row_number() OVER (PARTITION BY outlet_id ORDER BY item_id NULLS LAST,
          outlet_type NULLS LAST, outlet_size NULLS LAST, outlet_tier NULLS LAST,
          outlet_year_opened NULLS LAST, outlet_age_years NULLS LAST) AS rn FROM staged) WHERE rn = 1),
fact AS (
  SELECT md5(p.item_id || '|' || p.outlet_id) AS fact_key, d.product_key, o.outlet_key,
         p.item_id, p.outlet_id, d.price_tier, o.outlet_type_rank, p.item_mrp, p.item_shelf_fraction,
         p.item_weight_kg,
         CAST(round(p.item_mrp * p.item_shelf_fraction, 4) AS DECIMAL(18,4)) AS weighted_revenue_potential
  FROM (SELECT *, row_number() OVER (PARTITION BY item_id, outlet_id ORDER BY item_mrp NULLS LAST,
          item_shelf_fraction NULLS LAST, item_weight_kg NULLS LAST) AS rn
        FROM staged WHERE item_id IS NOT NULL AND outlet_id IS NOT NULL) p
  JOIN dim_product d ON p.item_id = d.item_id
  JOIN dim_outlet o ON p.outlet_id = o.outlet_id
  WHERE p.rn = 1),
fp AS (SELECT f.*, d.item_category FROM fact f JOIN dim_product d ON f.product_key = d.product_key),
fo AS (SELECT f.*, o.outlet_type, o.outlet_tier, o.outlet_size
       FROM fact f JOIN dim_outlet o ON f.outlet_key = o.outlet_key)
"""

CHANGES = """
ch_dedup AS (
  SELECT event_id, event_time, arrival_time, op, item_identifier, outlet_identifier, item_mrp, item_visibility
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_time) AS rn
        FROM listing_changes) WHERE rn = 1),
ch_class AS (
  SELECT *,
    CASE WHEN op IS NULL OR op NOT IN ('upsert', 'delete') THEN 'bad_op'
         WHEN item_identifier IS NULL OR outlet_identifier IS NULL THEN 'missing_key'
         WHEN op = 'upsert' AND (item_mrp IS NULL OR item_visibility IS NULL) THEN 'missing_value'
         WHEN op = 'upsert' AND (item_mrp < 0 OR item_visibility < 0 OR item_visibility > 1) THEN 'out_of_range'
    END AS reason,
    arrival_time > event_time + INTERVAL 24 HOURS AS is_late
  FROM ch_dedup),
ch_valid AS (SELECT * EXCLUDE (reason) FROM ch_class WHERE reason IS NULL)
"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip() for p in parts) + "\n"


def _state(as_of: str | None) -> str:
    cond = f"WHERE event_time <= TIMESTAMPTZ '{as_of}'" if as_of else ""
    return f"""
SELECT COALESCE(g.item_identifier, f.item_id) AS item_id, COALESCE(g.outlet_identifier, f.outlet_id) AS outlet_id,
       CASE WHEN g.event_id IS NOT NULL THEN {_dec('g.item_mrp', 12, 2)} ELSE f.item_mrp END AS item_mrp,
       CASE WHEN g.event_id IS NOT NULL THEN {_dec('g.item_visibility', 9, 4)} ELSE f.item_shelf_fraction END
         AS item_shelf_fraction,
       g.event_id AS last_event_id, g.event_time AS updated_at
FROM fact f FULL OUTER JOIN (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY item_identifier, outlet_identifier
                   ORDER BY event_time DESC, event_id DESC) AS rn FROM ch_valid {cond}) WHERE rn = 1) g
  ON f.item_id = g.item_identifier AND f.outlet_id = g.outlet_identifier
WHERE g.op IS NULL OR g.op <> 'delete'
"""


STAGED_LISTINGS = _with(LAYERS) + "SELECT * FROM staged"
CLEAN_LISTINGS = _with(LAYERS) + "SELECT * FROM clean"
DIM_PRODUCT = _with(LAYERS) + "SELECT * FROM dim_product"
DIM_OUTLET = _with(LAYERS) + "SELECT * FROM dim_outlet"
FACT_LISTINGS = _with(LAYERS) + "SELECT * FROM fact"

IMPUTATION_STATISTICS = _with(LAYERS) + """
SELECT 'item_type' AS kind, s.item_type AS group_value, c.rows, s.med_w AS median_weight,
       s.pos_mean AS mean_positive_visibility, CAST(NULL AS VARCHAR) AS modal_size
FROM item_stats s JOIN (SELECT item_type, count(*) AS rows FROM raw GROUP BY item_type) c USING (item_type)
UNION ALL
SELECT 'outlet_type', t.outlet_type, t.rows, NULL, NULL, COALESCE(m.mode_size, 'N/A')
FROM (SELECT outlet_type, count(*) AS rows FROM raw WHERE outlet_type IS NOT NULL GROUP BY outlet_type) t
LEFT JOIN size_mode m USING (outlet_type)
"""

EXECUTIVE_KPIS = _with(LAYERS) + f"""
SELECT count(DISTINCT item_id) AS total_skus, count(DISTINCT outlet_id) AS total_outlets,
       CAST(round(sum(weighted_revenue_potential), 0) AS DOUBLE) AS total_potential,
       {_pct_rounded("count(*) FILTER (WHERE price_tier = 'Premium')", "count(*)")} AS pct_premium,
       {_pct_rounded("count(*) FILTER (WHERE price_tier = 'Budget')", "count(*)")} AS pct_budget,
       count(DISTINCT item_category) AS total_categories
FROM fp
"""

PRICE_TIER_BREAKDOWN = _with(LAYERS) + f"""
SELECT price_tier, count(DISTINCT item_id) AS skus,
       CAST(round(sum(weighted_revenue_potential), 0) AS DOUBLE) AS revenue_potential,
       {_avg_rounded('item_mrp', 2)} AS avg_mrp
FROM fact GROUP BY price_tier
ORDER BY CASE price_tier WHEN 'Budget' THEN 0 WHEN 'Mid-Range' THEN 1 ELSE 2 END, price_tier
"""

_SHELF_BY_CATEGORY = f"""
SELECT item_category, {_avg_rounded('item_shelf_fraction', 4)} AS avg_shelf,
       {_avg_rounded('item_mrp', 2)} AS avg_mrp, count(DISTINCT item_id) AS skus,
       CAST(round(sum(weighted_revenue_potential), 0) AS DOUBLE) AS total_potential
FROM fp GROUP BY item_category
"""
SHELF_BY_CATEGORY = _with(LAYERS) + _SHELF_BY_CATEGORY + " ORDER BY avg_shelf DESC NULLS LAST, item_category"

SHELF_VS_PRICE = _with(LAYERS) + f"""
SELECT item_category, CAST(item_mrp AS DOUBLE) AS item_mrp,
       {_avg_rounded('item_shelf_fraction', 4)} AS avg_shelf, price_tier
FROM fp GROUP BY item_category, item_mrp, price_tier
"""

_OUTLET_PROFILE = f"""
SELECT outlet_type, outlet_tier, outlet_size, {_avg_rounded('item_mrp', 2)} AS avg_mrp,
       count(DISTINCT item_id) AS catalog_breadth,
       CAST(round(sum(weighted_revenue_potential), 0) AS DOUBLE) AS total_potential,
       {_avg_rounded('item_shelf_fraction', 4)} AS avg_shelf
FROM fo GROUP BY outlet_type, outlet_tier, outlet_size
"""
OUTLET_PROFILE = _with(LAYERS) + _OUTLET_PROFILE + " ORDER BY total_potential DESC NULLS LAST"

_REVENUE_BY_CATEGORY = """
SELECT item_category, price_tier, CAST(round(sum(weighted_revenue_potential), 0) AS DOUBLE) AS total_potential
FROM fp GROUP BY item_category, price_tier
"""
REVENUE_BY_CATEGORY = _with(LAYERS) + _REVENUE_BY_CATEGORY + " ORDER BY total_potential DESC NULLS LAST"

_TIER_BY_OUTLET = """
SELECT outlet_tier, price_tier, CAST(round(sum(weighted_revenue_potential), 0) AS DOUBLE) AS total_potential
FROM fo GROUP BY outlet_tier, price_tier
"""
TIER_BY_OUTLET = (_with(LAYERS) + _TIER_BY_OUTLET
                  + " ORDER BY outlet_tier NULLS LAST, price_tier NULLS LAST")

_DERIVED = f"""
op AS ({_OUTLET_PROFILE}),
rbc AS ({_REVENUE_BY_CATEGORY}),
sbc AS ({_SHELF_BY_CATEGORY}),
ptb AS (SELECT price_tier, count(DISTINCT item_id) AS skus,
               CAST(round(sum(weighted_revenue_potential), 0) AS DOUBLE) AS revenue_potential
        FROM fact GROUP BY price_tier),
cat_tot AS (SELECT item_category, sum(COALESCE(total_potential, 0)) AS total_potential
            FROM rbc WHERE item_category IS NOT NULL GROUP BY item_category),
top10 AS (SELECT * FROM cat_tot ORDER BY total_potential DESC, item_category LIMIT 10),
eff AS (SELECT c.item_category, c.total_potential, s.skus, s.avg_shelf,
               c.total_potential / s.skus AS efficiency
        FROM cat_tot c JOIN sbc s ON c.item_category = s.item_category)
"""

POTENTIAL_BY_OUTLET_TYPE = _with(LAYERS, _DERIVED) + """
SELECT outlet_type, sum(COALESCE(total_potential, 0)) AS total_potential
FROM op WHERE outlet_type IS NOT NULL GROUP BY outlet_type ORDER BY total_potential, outlet_type
"""
TOP_CATEGORIES = _with(LAYERS, _DERIVED) + "SELECT item_category, total_potential FROM top10 ORDER BY total_potential, item_category"
TOP_CATEGORY_TIER_MIX = _with(LAYERS, _DERIVED) + """
SELECT item_category, price_tier, total_potential FROM rbc
WHERE item_category IN (SELECT item_category FROM top10)
"""
CATEGORY_EFFICIENCY = _with(LAYERS, _DERIVED) + "SELECT * FROM eff"
TOP_TIER_INSIGHT = _with(LAYERS, _DERIVED) + """
SELECT price_tier, revenue_potential,
       COALESCE(100.0 * (SELECT sum(skus) FROM ptb WHERE price_tier = 'Budget') / (SELECT sum(skus) FROM ptb), 0)
         AS budget_pct
FROM ptb
ORDER BY revenue_potential DESC NULLS LAST,
         CASE price_tier WHEN 'Budget' THEN 0 WHEN 'Mid-Range' THEN 1 ELSE 2 END, price_tier NULLS LAST
LIMIT 1
"""
BEST_OUTLET_PROFILE = _with(LAYERS, _DERIVED) + """
SELECT outlet_type, outlet_tier, total_potential, catalog_breadth FROM op
ORDER BY total_potential DESC NULLS LAST, outlet_type NULLS LAST, outlet_tier NULLS LAST, outlet_size NULLS LAST
LIMIT 1
"""
SHELF_EXTREMES = _with(LAYERS, _DERIVED) + """
SELECT (SELECT item_category FROM sbc WHERE avg_shelf IS NOT NULL
        ORDER BY avg_shelf DESC, item_category NULLS LAST LIMIT 1) AS top_shelf,
       (SELECT item_category FROM sbc WHERE avg_shelf IS NOT NULL
        ORDER BY avg_shelf ASC, item_category NULLS LAST LIMIT 1) AS low_shelf
"""
CATEGORY_LEADERS = _with(LAYERS, _DERIVED) + """
SELECT a.item_category AS top_cat, a.total_potential AS top_pot, b.item_category AS top_eff
FROM (SELECT * FROM eff ORDER BY total_potential DESC, item_category LIMIT 1) a,
     (SELECT * FROM eff ORDER BY efficiency DESC, item_category LIMIT 1) b
"""


def _union(selects: list[str]) -> str:
    return "\nUNION ALL\n".join(selects)


CHECK_NOT_NULL = _with(LAYERS) + _union([
    f"SELECT 'raw_listings' AS table_name, 'not_null' AS rule, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS failures, count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM raw"
    for c in schema.RAW_COLUMNS])

CHECK_UNIQUE = """
SELECT 'listing_files' AS table_name, 'unique' AS rule, 'file_name' AS column_name, count(*) AS failures,
       count(*) = 0 AS passed
FROM (SELECT file_name FROM listing_files WHERE file_name IS NOT NULL GROUP BY file_name HAVING count(*) > 1)
UNION ALL
SELECT 'listing_changes', 'unique', 'event_id', count(*), count(*) = 0
FROM (SELECT event_id FROM listing_changes WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1)
"""

CHECK_ACCEPTED_VALUES = _with(LAYERS) + _union([
    f"SELECT 'stg_sales' AS table_name, 'accepted_values' AS rule, '{c}' AS column_name, "
    f"count(DISTINCT {c}) FILTER (WHERE {c} NOT IN ({vals})) AS failures, "
    f"count(DISTINCT {c}) FILTER (WHERE {c} NOT IN ({vals})) = 0 AS passed FROM staged"
    for c, vals in [("fat_content", "'Low Fat', 'Regular'"),
                    ("outlet_type", "'Grocery Store', 'Supermarket Type1', 'Supermarket Type2', 'Supermarket Type3'"),
                    ("outlet_tier", "'Tier 1', 'Tier 2', 'Tier 3'")]])

CHECK_RELATIONSHIPS = _union([
    f"SELECT '{child}' AS table_name, 'relationships' AS rule, '{col}' AS column_name, count(*) AS failures, "
    f"count(*) = 0 AS passed FROM {child} c WHERE c.{col} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col})"
    for child, col, parent, pcol in [
        ("listing_changes", "item_identifier", "listings", '"Item_Identifier"'),
        ("listing_changes", "outlet_identifier", "listings", '"Outlet_Identifier"'),
        ("listings", "source_file", "listing_files", "file_name")]])

CHECK_UNIQUE_GRAIN = _with(LAYERS) + """
SELECT 'stg_sales' AS table_name, 'unique_combination' AS rule, 'item_id,outlet_id' AS column_name,
       count(*) AS failures, COALESCE(sum(n - 1), 0) AS duplicate_rows, count(*) = 0 AS passed
FROM (SELECT item_id, outlet_id, count(*) AS n FROM staged
      WHERE item_id IS NOT NULL AND outlet_id IS NOT NULL GROUP BY item_id, outlet_id HAVING count(*) > 1)
"""


def _exact_domain(table: str, src: str, col: str, values: list[str]) -> str:
    vals = ", ".join(f"'{v}'" for v in values)
    return f"""
SELECT '{table}' AS table_name, 'exact_domain' AS rule, '{col}' AS column_name,
       list_sort(list(COALESCE(v, 'NULL')) FILTER (WHERE v IS NULL OR v NOT IN ({vals}))) AS unexpected,
       list_sort(list_filter([{vals}], lambda x: NOT list_contains(list(v) FILTER (WHERE v IN ({vals})), x))) AS absent,
       CAST(count(*) FILTER (WHERE v IS NULL OR v NOT IN ({vals}))
            + len(list_filter([{vals}], lambda x: NOT list_contains(list(v) FILTER (WHERE v IN ({vals})), x))) AS BIGINT)
         AS failures,
       count(*) FILTER (WHERE v IS NULL OR v NOT IN ({vals}))
            + len(list_filter([{vals}], lambda x: NOT list_contains(list(v) FILTER (WHERE v IN ({vals})), x))) = 0
         AS passed
FROM (SELECT DISTINCT {col} AS v FROM {src})"""


CHECK_EXACT_DOMAIN = _with(LAYERS) + _union([
    _exact_domain("clean_sales", "clean", "item_fat_content", ["Low Fat", "Regular"]),
    _exact_domain("clean_sales", "clean", "outlet_type",
                  ["Grocery Store", "Supermarket Type1", "Supermarket Type2", "Supermarket Type3"])])

CHECK_FORBIDDEN_VALUE = _with(LAYERS) + """
SELECT 'raw_listings' AS table_name, 'forbidden_value' AS rule, 'item_visibility' AS column_name,
       count(*) FILTER (WHERE item_visibility = 0) AS failures,
       count(*) FILTER (WHERE item_visibility = 0) = 0 AS passed FROM raw
UNION ALL
SELECT 'clean_sales', 'forbidden_value', 'item_visibility', count(*) FILTER (WHERE item_visibility = 0),
       count(*) FILTER (WHERE item_visibility = 0) = 0 FROM clean
"""

CHECK_ROW_COUNT = _with(LAYERS) + """
SELECT s.n AS source_rows, r.n AS raw_rows, c.n AS clean_rows,
       abs(r.n - c.n) + abs(s.n - r.n) AS failures, abs(r.n - c.n) + abs(s.n - r.n) = 0 AS passed
FROM (SELECT count(*) AS n FROM listings) s, (SELECT count(*) AS n FROM raw) r, (SELECT count(*) AS n FROM clean) c
"""

CLEAN_QUALITY_GATE = _with(LAYERS) + """
SELECT table_name, rule, column_name, failures, passed FROM (
""" + _exact_domain("clean_sales", "clean", "item_fat_content", ["Low Fat", "Regular"]) + """)
UNION ALL
SELECT 'clean_sales', 'not_null', 'item_weight', count(*) FILTER (WHERE item_weight IS NULL),
       count(*) FILTER (WHERE item_weight IS NULL) = 0 FROM clean
UNION ALL
SELECT 'clean_sales', 'not_null', 'outlet_size', count(*) FILTER (WHERE outlet_size IS NULL),
       count(*) FILTER (WHERE outlet_size IS NULL) = 0 FROM clean
UNION ALL
SELECT 'clean_sales', 'forbidden_value', 'item_visibility', count(*) FILTER (WHERE item_visibility = 0),
       count(*) FILTER (WHERE item_visibility = 0) = 0 FROM clean
UNION ALL
SELECT 'clean_sales', 'row_count', '*', abs((SELECT count(*) FROM raw) - (SELECT count(*) FROM clean)),
       (SELECT count(*) FROM raw) = (SELECT count(*) FROM clean)
"""

_DATA = ", ".join(schema.DATA_COLUMNS)

PROFILE_OVERVIEW = _with(LAYERS) + _union([
    f"SELECT '{c}' AS column_name, {i + 1} AS position, "
    f"'{ {'string': 'string', 'double': 'double', 'integer': 'int'}[f.dataType.typeName()] }' AS data_type, "
    f"count({c}) AS non_null, count(*) AS row_count, 12 AS column_count FROM raw"
    for i, (c, f) in enumerate(zip(schema.DATA_COLUMNS, schema.RAW.fields))])

PROFILE_NULLS = _with(LAYERS) + "SELECT * FROM (" + _union([
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"CAST((count(*) FILTER (WHERE {c} IS NULL) * 10000) // count(*) + CASE "
    f"WHEN 2 * ((count(*) FILTER (WHERE {c} IS NULL) * 10000) % count(*)) > count(*) THEN 1 "
    f"WHEN 2 * ((count(*) FILTER (WHERE {c} IS NULL) * 10000) % count(*)) = count(*) "
    f"AND ((count(*) FILTER (WHERE {c} IS NULL) * 10000) // count(*)) % 2 = 1 THEN 1 ELSE 0 END AS DOUBLE) / 100"
    f" AS pct FROM raw" for c in schema.DATA_COLUMNS]) + ") WHERE nulls > 0"

PROFILE_DUPLICATES = _with(LAYERS) + f"""
SELECT (SELECT count(*) FROM raw) AS rows, (SELECT count(*) FROM (SELECT DISTINCT {_DATA} FROM raw)) AS distinct_rows,
       (SELECT count(*) FROM raw) - (SELECT count(*) FROM (SELECT DISTINCT {_DATA} FROM raw)) AS duplicate_rows
"""

PROFILE_VALUE_COUNTS = _with(LAYERS) + "SELECT * FROM (" + _union([
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n FROM raw WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in schema.LABEL_COLUMNS]) + ") ORDER BY column_name, n DESC, value"

PROFILE_ZERO_COUNT = _with(LAYERS) + """
SELECT count(*) FILTER (WHERE item_visibility = 0) AS zeros, count(*) AS rows FROM raw
"""


def _histogram(values: str) -> str:
    return f"""
vals AS ({values}),
rng0 AS (SELECT min(v) AS lo, max(v) AS hi, count(*) AS cnt FROM vals),
rng AS (SELECT CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo0, CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi0,
               cnt FROM rng0),
w AS (SELECT lo0, hi0, cnt, (hi0 - lo0) / 40 AS w FROM rng),
g AS (SELECT v, lo0, w, CAST(floor((v - lo0) / w) AS INTEGER) AS g FROM vals, w),
b AS (SELECT least(greatest(CASE WHEN v < lo0 + g * w THEN g - 1 WHEN v >= lo0 + (g + 1) * w THEN g + 1
                                 ELSE g END, 0), 39) AS bin FROM g),
counts AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT CAST(i AS INTEGER) AS bin, lo0 + i * w AS lo, lo0 + (i + 1) * w AS hi, COALESCE(n, 0) AS n
FROM range(40) t(i) CROSS JOIN w LEFT JOIN counts ON counts.bin = i WHERE cnt > 0 ORDER BY bin"""


PROFILE_HISTOGRAM = "WITH " + LAYERS.strip() + ", " + _histogram(
    "SELECT item_outlet_sales AS v FROM raw WHERE item_outlet_sales IS NOT NULL").strip()
PROFILE_LOG_HISTOGRAM = "WITH " + LAYERS.strip() + ", " + _histogram(
    "SELECT ln(1 + item_outlet_sales) AS v FROM raw WHERE item_outlet_sales > -1").strip()

PROFILE_DISTRIBUTION = _with(LAYERS) + """
SELECT count(item_outlet_sales) AS n, avg(item_outlet_sales) AS mean, median(item_outlet_sales) AS median,
       CASE WHEN count(item_outlet_sales) >= 3 AND var_pop(item_outlet_sales) > 0 THEN skewness(item_outlet_sales) END
         AS skew
FROM raw
"""

SALES_BY_CATEGORY = _with(LAYERS) + """
SELECT item_type, COALESCE(sum(item_outlet_sales), 0) AS total_sales, avg(item_outlet_sales) AS avg_sales,
       count(item_outlet_sales) AS n_items
FROM raw WHERE item_type IS NOT NULL GROUP BY item_type ORDER BY total_sales DESC, item_type
"""

SALES_BY_OUTLET_ATTRIBUTE = _with(LAYERS) + """
SELECT * FROM (
  SELECT 'outlet_type' AS attribute, outlet_type AS value, avg(item_outlet_sales) AS avg_sales
  FROM raw WHERE outlet_type IS NOT NULL GROUP BY outlet_type
  UNION ALL
  SELECT 'outlet_size', outlet_size, avg(item_outlet_sales) FROM raw WHERE outlet_size IS NOT NULL GROUP BY outlet_size)
ORDER BY attribute, avg_sales NULLS LAST, value
"""


def _r(a: str, b: str) -> str:
    x, y = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
    core = (f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
            f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END")
    if a == b:
        core = f"CASE WHEN ({core}) IS NOT NULL THEN 1.0 END"
    return core


CORRELATION_MATRIX = _with(LAYERS) + _union([
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, {_r(min(a, b, key=schema.NUMERIC_COLUMNS.index), max(a, b, key=schema.NUMERIC_COLUMNS.index))} AS r FROM raw"
    for a in schema.NUMERIC_COLUMNS for b in schema.NUMERIC_COLUMNS])

TARGET_CORRELATIONS = _with(LAYERS) + "SELECT * FROM (" + _union([
    f"SELECT '{c}' AS column_name, {_r(c, 'item_outlet_sales')} AS r FROM raw"
    for c in schema.NUMERIC_COLUMNS]) + ") ORDER BY r DESC NULLS LAST, column_name"

FILTER_EQUALS = _with(LAYERS) + "SELECT * FROM raw WHERE outlet_type = 'Supermarket Type1'"

UNION_ALL_RELATIONS = _with(LAYERS) + """
SELECT 'snapshot' AS origin, item_identifier, outlet_identifier, item_mrp, item_visibility,
       CAST(NULL AS TIMESTAMPTZ) AS observed_at FROM raw
UNION ALL
SELECT 'change', item_identifier, outlet_identifier, item_mrp, item_visibility, event_time
FROM listing_changes WHERE op = 'upsert'
"""

FILE_LOAD_RECONCILIATION = """
WITH d AS (SELECT file_name, max(declared_rows) AS declared_rows FROM listing_files GROUP BY file_name),
     l AS (SELECT source_file AS file_name, count(*) AS loaded_rows FROM listings GROUP BY source_file),
     j AS (SELECT COALESCE(d.file_name, l.file_name) AS file_name, d.file_name IS NOT NULL AS registered,
                  d.declared_rows, COALESCE(l.loaded_rows, 0) AS loaded_rows
           FROM d FULL OUTER JOIN l ON d.file_name = l.file_name)
SELECT file_name, registered, declared_rows, loaded_rows,
       CASE WHEN loaded_rows = 0 THEN 'missing' WHEN NOT registered THEN 'unregistered'
            WHEN declared_rows IS NULL THEN 'undeclared' WHEN loaded_rows = declared_rows THEN 'complete'
            WHEN loaded_rows < declared_rows THEN 'partial' ELSE 'excess' END AS status
FROM j
"""

CHANGE_STREAM_INGEST = _with(CHANGES) + "SELECT * FROM ch_valid"
CHANGE_QUARANTINE = _with(CHANGES) + "SELECT * EXCLUDE (is_late) FROM ch_class WHERE reason IS NOT NULL"
LISTING_STATE_UPSERT = _with(LAYERS, CHANGES) + _state(None)
LISTING_AS_OF = _with(LAYERS, CHANGES) + _state("2026-04-01 00:00:00+00")

TIER_CROSSING_CHANGES = _with(LAYERS, CHANGES) + f"""
SELECT event_id, item_id, outlet_id, event_time, CAST(new_mrp AS DOUBLE) AS new_mrp, dim_tier, new_tier FROM (
  SELECT c.event_id, d.item_id, c.outlet_identifier AS outlet_id, c.event_time,
         {_dec('c.item_mrp', 12, 2)} AS new_mrp, d.price_tier AS dim_tier,
         CASE WHEN {_dec('c.item_mrp', 12, 2)} < 70 THEN 'Budget'
              WHEN {_dec('c.item_mrp', 12, 2)} < 140 THEN 'Mid-Range' ELSE 'Premium' END AS new_tier
  FROM ch_valid c JOIN dim_product d ON c.item_identifier = d.item_id WHERE c.op = 'upsert')
WHERE new_tier <> dim_tier
"""

OUTLET_CHANGE_WINDOWS = _with(CHANGES) + """
SELECT outlet_identifier, date_trunc('day', event_time AT TIME ZONE 'UTC') AS window_start,
       count(*) FILTER (WHERE op = 'upsert') AS upserts, count(*) FILTER (WHERE op = 'delete') AS deletes,
       count(DISTINCT item_identifier) AS items_changed, avg(item_mrp) FILTER (WHERE op = 'upsert') AS avg_new_mrp
FROM ch_valid WHERE NOT is_late
GROUP BY outlet_identifier, date_trunc('day', event_time AT TIME ZONE 'UTC')
"""

FACT_INCREMENTAL_MERGE = _with(LAYERS, CHANGES, "st AS (" + _state(None) + ")") + """
SELECT md5(s.item_id || '|' || s.outlet_id) AS fact_key, d.product_key, o.outlet_key, s.item_id, s.outlet_id,
       d.price_tier, o.outlet_type_rank, s.item_mrp, s.item_shelf_fraction,
       CASE WHEN f.item_id IS NOT NULL THEN f.item_weight_kg ELSE d.item_weight_kg END AS item_weight_kg,
       CAST(round(s.item_mrp * s.item_shelf_fraction, 4) AS DECIMAL(18,4)) AS weighted_revenue_potential
FROM st s JOIN dim_product d ON s.item_id = d.item_id JOIN dim_outlet o ON s.outlet_id = o.outlet_id
LEFT JOIN fact f ON f.item_id = s.item_id AND f.outlet_id = s.outlet_id
"""


TIER_MIX_PIVOT = _with(LAYERS) + f"""
SELECT outlet_tier,
       COALESCE(sum(total_potential) FILTER (WHERE price_tier = 'Budget'), 0) AS "Budget",
       COALESCE(sum(total_potential) FILTER (WHERE price_tier = 'Mid-Range'), 0) AS "Mid-Range",
       COALESCE(sum(total_potential) FILTER (WHERE price_tier = 'Premium'), 0) AS "Premium"
FROM ({_TIER_BY_OUTLET}) WHERE outlet_tier IS NOT NULL GROUP BY outlet_tier ORDER BY outlet_tier
"""


def _long(model: str, relation: str, columns: list[str]) -> str:
    return _union([f"SELECT '{model}' AS model_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS v "
                   f"FROM {relation}" for c in columns])


_MODEL_VALUES = "model_values AS (" + _union([
    _long("stg_sales", "staged", schema.STG_COLUMNS),
    _long("dim_product", "dim_product", schema.DIM_PRODUCT_COLUMNS),
    _long("dim_outlet", "dim_outlet", schema.DIM_OUTLET_COLUMNS),
    _long("fact_sales", "fact", schema.FACT_COLUMNS)]) + ")"

# Every rule of the catalog evaluated over the four relations, stacked as
# (model_name, column_name, value-as-text) rows, so the SQL follows the catalog.
MODEL_TEST_SUITE = _with(LAYERS, _MODEL_VALUES) + """
SELECT r.rule_id, r.model_name, r.column_name, r.test_name, f.failures, f.failures = 0 AS passed
FROM rule_catalog r JOIN (
  SELECT r.rule_id,
    CASE r.test_name
      WHEN 'not_null' THEN (SELECT count(*) FROM model_values m
                            WHERE m.model_name = r.model_name AND m.column_name = r.column_name AND m.v IS NULL)
      WHEN 'unique' THEN (SELECT count(*) FROM (SELECT v FROM model_values m
                            WHERE m.model_name = r.model_name AND m.column_name = r.column_name AND m.v IS NOT NULL
                            GROUP BY v HAVING count(*) > 1))
      WHEN 'accepted_values' THEN (SELECT count(DISTINCT v) FROM model_values m
                            WHERE m.model_name = r.model_name AND m.column_name = r.column_name AND m.v IS NOT NULL
                              AND NOT list_contains(r.accepted_values, m.v))
      WHEN 'relationships' THEN (SELECT count(*) FROM model_values m
                            WHERE m.model_name = r.model_name AND m.column_name = r.column_name AND m.v IS NOT NULL
                              AND NOT EXISTS (SELECT 1 FROM model_values p WHERE p.model_name = r.parent_model
                                              AND p.column_name = r.parent_column AND p.v = m.v))
    END AS failures
  FROM rule_catalog r) f ON r.rule_id = f.rule_id
ORDER BY r.rule_id
"""

RAW_LISTINGS = _with(LAYERS) + "SELECT * FROM raw"

PUBLISHED_RELATIONS = _with(LAYERS) + """
SELECT 'stg_sales' AS relation, 'view' AS kind, (SELECT count(*) FROM staged) AS row_count
UNION ALL SELECT 'dim_product', 'table', (SELECT count(*) FROM dim_product)
UNION ALL SELECT 'dim_outlet', 'table', (SELECT count(*) FROM dim_outlet)
UNION ALL SELECT 'fact_sales', 'table', (SELECT count(*) FROM fact)
"""


def _conflicts(key: str, columns: list[str]) -> str:
    counts = ", ".join(f"count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS n_{c}"
                       for c in columns)
    names = ", ".join(f"CASE WHEN n_{c} > 1 THEN '{c}' END" for c in sorted(columns))
    return f"""
SELECT {key}, n_rows, list_sort(list_filter([{names}], lambda x: x IS NOT NULL)) AS conflicting_columns,
       greatest({", ".join(f"n_{c}" for c in columns)}) AS n_variants
FROM (SELECT {key}, count(*) AS n_rows, {counts} FROM staged WHERE {key} IS NOT NULL GROUP BY {key})
WHERE greatest({", ".join(f"n_{c}" for c in columns)}) > 1"""


OUTLET_ATTRIBUTE_CONFLICTS = _with(LAYERS) + _conflicts(
    "outlet_id", ["outlet_type", "outlet_size", "outlet_tier", "outlet_year_opened"])
ITEM_ATTRIBUTE_CONFLICTS = _with(LAYERS) + _conflicts("item_id", ["item_category", "fat_content", "item_weight_kg"])


def _describe_numeric(c: str, top: bool) -> str:
    return (f"SELECT '{c}' AS column_name, 'numeric' AS kind, count({c}) AS count, avg({c}) AS mean, "
            f"CASE WHEN count({c}) > 1 THEN stddev_samp({c}) END AS std, CAST(min({c}) AS DOUBLE) AS min, "
            f"quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75, "
            f"CAST(max({c}) AS DOUBLE) AS max, NULL AS unique, {'NULL AS top, ' if top else ''}NULL AS freq FROM raw")


def _describe_text(c: str, top: bool) -> str:
    top_sql = (f"(SELECT {c} FROM raw WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) "
               f"AS top, " if top else "")
    return (f"SELECT '{c}' AS column_name, 'text' AS kind, count({c}) AS count, NULL, NULL, NULL, NULL, NULL, "
            f"NULL, NULL, count(DISTINCT {c}) AS unique, {top_sql}"
            f"(SELECT max(n) FROM (SELECT count(*) AS n FROM raw WHERE {c} IS NOT NULL GROUP BY {c})) AS freq "
            f"FROM raw")


def _describe(top: bool) -> str:
    return _with(LAYERS) + _union([_describe_numeric(c, top) if c in schema.NUMERIC_COLUMNS
                                   else _describe_text(c, top) for c in schema.DATA_COLUMNS])


# Summary statistics per raw data column; the most frequent text value is the
# smallest among equally frequent ones.
PROFILE_DESCRIBE = _describe(top=True)
# The same without the most frequent value (checked through its frequency instead).
PROFILE_DESCRIBE_WITHOUT_TOP = _describe(top=False)


_SOURCE_DATA = ", ".join(f'"{f.name}"' for f in schema.LISTINGS_SOURCE.fields if f.name != "source_file")

RESENT_FILE_DETECTION = f"""
WITH fp AS (SELECT source_file AS file_name, list_sort(list(CAST(ROW({_SOURCE_DATA}) AS VARCHAR))) AS fp
            FROM listings GROUP BY source_file),
     rec AS (SELECT file_name, min(received_at) AS received_at FROM listing_files GROUP BY file_name),
     f AS (SELECT fp.file_name, fp.fp, rec.received_at FROM fp LEFT JOIN rec ON fp.file_name = rec.file_name),
     g AS (SELECT file_name, count(*) OVER (PARTITION BY fp) AS group_size,
                  first_value(file_name) OVER (PARTITION BY fp ORDER BY received_at NULLS LAST, file_name
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_file
           FROM f)
SELECT file_name, group_size, first_file, file_name <> first_file AS is_resend FROM g WHERE group_size >= 2
"""

# The five gate rows first; the declared tests only when every gate check passed.
_GATE_BODY = CLEAN_QUALITY_GATE[len(_with(LAYERS)):]
_SUITE_BODY = MODEL_TEST_SUITE[len(_with(LAYERS, _MODEL_VALUES)):]
NIGHTLY_REFRESH = _with(LAYERS, _MODEL_VALUES, "gate AS (" + _GATE_BODY + ")",
                        "suite AS (" + _SUITE_BODY.replace("ORDER BY r.rule_id", "") + ")") + """
SELECT CAST(NULL AS BIGINT) AS rule_id, table_name, rule, column_name, failures, passed FROM gate
UNION ALL
SELECT rule_id, model_name, test_name, column_name, failures, passed FROM suite
WHERE (SELECT bool_and(passed) FROM gate)
"""

POTENTIAL_SALES_AGREEMENT = _with(LAYERS) + f"""
, s AS (SELECT outlet_identifier AS outlet_id, item_outlet_sales AS sales,
               round({_dec('item_mrp', 12, 2)} * {_dec('item_visibility', 9, 4)}, 4) AS potential FROM clean),
r AS (SELECT outlet_id,
        rank() OVER (PARTITION BY outlet_id ORDER BY potential)
          + (count(*) OVER (PARTITION BY outlet_id, potential) - 1) / 2.0 AS p,
        rank() OVER (PARTITION BY outlet_id ORDER BY sales)
          + (count(*) OVER (PARTITION BY outlet_id, sales) - 1) / 2.0 AS q
      FROM s WHERE outlet_id IS NOT NULL AND potential IS NOT NULL AND sales IS NOT NULL)
SELECT outlet_id, count(*) AS n_rows,
       CASE WHEN min(p) < max(p) AND min(q) < max(q) THEN round(corr(p, q), 6) END AS rank_correlation
FROM r GROUP BY outlet_id
"""

PRODUCT_CONCENTRATION = _with(LAYERS) + """
, t AS (SELECT item_id, sum(weighted_revenue_potential) AS total FROM fact GROUP BY item_id),
r AS (SELECT item_id, rank() OVER (ORDER BY total DESC) AS potential_rank,
             CAST(sum(total) OVER (ORDER BY total DESC) AS DOUBLE) / CAST(sum(total) OVER () AS DOUBLE) AS share
      FROM t WHERE total > 0)
SELECT t.item_id, total, potential_rank, share FROM t LEFT JOIN r ON t.item_id = r.item_id
"""

PLANOGRAM_REALLOCATION = _with(LAYERS) + """
, f AS (SELECT *, row_number() OVER (PARTITION BY outlet_id, item_category
                    ORDER BY item_mrp DESC, item_shelf_fraction DESC, item_id) AS taker,
                  row_number() OVER (PARTITION BY outlet_id, item_category
                    ORDER BY item_shelf_fraction DESC, item_id) AS giver
        FROM fp WHERE item_mrp IS NOT NULL AND item_shelf_fraction >= 0)
SELECT a.outlet_id, a.item_id, a.item_category, a.item_mrp, a.item_shelf_fraction, b.item_shelf_fraction,
       round(a.item_mrp * (b.item_shelf_fraction - a.item_shelf_fraction), 4)
FROM f a JOIN f b ON a.outlet_id = b.outlet_id AND a.item_category IS NOT DISTINCT FROM b.item_category
                 AND a.taker = b.giver
"""

GATE_FAILURE_ROWS = _with(LAYERS) + """
SELECT * FROM (
  SELECT source_file, outlet_identifier, item_identifier, item_type, item_fat_content,
         list_filter([CASE WHEN coalesce(item_fat_content, '') NOT IN ('Low Fat', 'Regular') THEN 'item_fat_content' END,
                      CASE WHEN item_visibility = 0 THEN 'item_visibility' END,
                      CASE WHEN item_weight IS NULL THEN 'item_weight' END,
                      CASE WHEN outlet_size IS NULL THEN 'outlet_size' END], lambda x: x IS NOT NULL) AS failed
  FROM clean) WHERE len(failed) > 0
"""

SNAPSHOT_FEED_DRIFT = _with(LAYERS, CHANGES) + f"""
, m AS (SELECT DISTINCT file_name, outlet_identifier, received_at FROM listing_files),
r AS (SELECT row_number() OVER () AS row_id, * FROM raw),
j AS (SELECT r.row_id, r.source_file, c.op,
             {_dec('r.item_mrp', 12, 2)} <> {_dec('c.item_mrp', 12, 2)} AS price,
             r.item_visibility <> 0 AND {_dec('r.item_visibility', 9, 4)} <> {_dec('c.item_visibility', 9, 4)} AS shelf,
             row_number() OVER (PARTITION BY r.row_id ORDER BY c.event_time DESC, c.event_id DESC) AS rn
      FROM r JOIN m ON r.source_file = m.file_name
      JOIN ch_valid c ON c.item_identifier = r.item_identifier AND c.outlet_identifier = r.outlet_identifier
                     AND c.event_time <= m.received_at)
SELECT m.file_name, m.outlet_identifier, m.received_at, count(j.op), count(*) FILTER (j.op = 'delete'),
       count(*) FILTER (j.op = 'upsert' AND price), count(*) FILTER (j.op = 'upsert' AND shelf)
FROM m LEFT JOIN (SELECT * FROM j WHERE rn = 1) j ON m.file_name = j.source_file
WHERE m.file_name IN (SELECT source_file FROM raw) GROUP BY ALL
"""

_STATE = "st AS (" + _state(None) + ")"
_MERGED = "merged AS (" + FACT_INCREMENTAL_MERGE[len(_with(LAYERS, CHANGES, _STATE)):] + ")"
POTENTIAL_CHANGE_BREAKDOWN = _with(LAYERS, CHANGES, _STATE, _MERGED) + """
, a AS (SELECT * FROM fact WHERE item_mrp IS NOT NULL AND item_shelf_fraction IS NOT NULL),
b AS (SELECT * FROM merged WHERE item_mrp IS NOT NULL AND item_shelf_fraction IS NOT NULL),
j AS (SELECT coalesce(a.item_id, b.item_id) AS item_id, a.item_mrp AS p0, a.item_shelf_fraction AS s0,
             b.item_mrp AS p1, b.item_shelf_fraction AS s1
      FROM a FULL JOIN b ON a.item_id = b.item_id AND a.outlet_id = b.outlet_id)
SELECT d.item_category, coalesce(sum(p0 * s0), 0), coalesce(sum(p1 * s1) FILTER (p0 IS NULL), 0),
       -coalesce(sum(p0 * s0) FILTER (p1 IS NULL), 0), coalesce(sum((p1 - p0) * s0), 0),
       coalesce(sum(p1 * (s1 - s0)), 0), coalesce(sum(p1 * s1), 0)
FROM j JOIN dim_product d ON j.item_id = d.item_id GROUP BY d.item_category
"""

# Query name -> reference SQL.
REFERENCE_SQL = {
    "listing_cleaning": CLEAN_LISTINGS,
    "staged_listings": STAGED_LISTINGS,
    "dim_product": DIM_PRODUCT,
    "dim_outlet": DIM_OUTLET,
    "fact_listings": FACT_LISTINGS,
    "imputation_statistics": IMPUTATION_STATISTICS,
    "executive_kpis": EXECUTIVE_KPIS,
    "price_tier_breakdown": PRICE_TIER_BREAKDOWN,
    "shelf_by_category": SHELF_BY_CATEGORY,
    "shelf_vs_price": SHELF_VS_PRICE,
    "outlet_profile": OUTLET_PROFILE,
    "revenue_by_category": REVENUE_BY_CATEGORY,
    "tier_by_outlet": TIER_BY_OUTLET,
    "potential_by_outlet_type": POTENTIAL_BY_OUTLET_TYPE,
    "top_categories": TOP_CATEGORIES,
    "top_category_tier_mix": TOP_CATEGORY_TIER_MIX,
    "category_efficiency": CATEGORY_EFFICIENCY,
    "top_tier_insight": TOP_TIER_INSIGHT,
    "best_outlet_profile": BEST_OUTLET_PROFILE,
    "shelf_extremes": SHELF_EXTREMES,
    "category_leaders": CATEGORY_LEADERS,
    "check_not_null": CHECK_NOT_NULL,
    "check_unique": CHECK_UNIQUE,
    "check_accepted_values": CHECK_ACCEPTED_VALUES,
    "check_relationships": CHECK_RELATIONSHIPS,
    "check_unique_grain": CHECK_UNIQUE_GRAIN,
    "check_exact_domain": CHECK_EXACT_DOMAIN,
    "check_forbidden_value": CHECK_FORBIDDEN_VALUE,
    "check_row_count": CHECK_ROW_COUNT,
    "clean_quality_gate": CLEAN_QUALITY_GATE,
    "filter_equals": FILTER_EQUALS,
    "union_all_relations": UNION_ALL_RELATIONS,
    "tier_mix_pivot": TIER_MIX_PIVOT,
    "raw_listing_ingest": RAW_LISTINGS,
    "incremental_listing_ingest": RAW_LISTINGS,
    "database_bulk_load": CLEAN_LISTINGS,
    "database_scan": CLEAN_LISTINGS,
    "publish_layers": PUBLISHED_RELATIONS,
    "dashboard_refresh": EXECUTIVE_KPIS,
    "nightly_refresh": NIGHTLY_REFRESH,
    "outlet_attribute_conflicts": OUTLET_ATTRIBUTE_CONFLICTS,
    "item_attribute_conflicts": ITEM_ATTRIBUTE_CONFLICTS,
    "model_test_suite": MODEL_TEST_SUITE,
    "change_stream_ingest": CHANGE_STREAM_INGEST,
    "change_quarantine": CHANGE_QUARANTINE,
    "listing_state_upsert": LISTING_STATE_UPSERT,
    "outlet_change_windows": OUTLET_CHANGE_WINDOWS,
    "fact_incremental_merge": FACT_INCREMENTAL_MERGE,
    "potential_sales_agreement": POTENTIAL_SALES_AGREEMENT,
    "product_concentration": PRODUCT_CONCENTRATION,
    "planogram_reallocation": PLANOGRAM_REALLOCATION,
    "gate_failure_rows": GATE_FAILURE_ROWS,
    "potential_change_breakdown": POTENTIAL_CHANGE_BREAKDOWN,
}

