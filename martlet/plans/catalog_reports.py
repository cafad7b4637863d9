"""Catalog reports: profiles, cleaning steps, side views and top lists.

Each function takes a session and the folder holding ``product_catalog``
(and ``products`` for the price-ordered product list) and returns a
DataFrame; those that look for duplicates or exact quantiles run a first pass
right away.  The ``*_SQL`` constants state the same results in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.missing import nan_as_null
from martlet.operators import cleaning, duplicates, ordering, profile
from martlet.operators.quantiles import approx_quantiles, long_values
from martlet.session import scratch_path
from martlet.sources.csv import read_csv, write_csv
from martlet.sources.tables import load_table
from martlet.specs import CATALOG_COLUMNS, CATALOG_SCHEMA, CATALOG_TEXT_FILL_COLUMNS

_FLOATS = [f.name for f in CATALOG_SCHEMA.fields if f.dataType.typeName() == "double"]
_TYPES = {f.name: f.dataType.simpleString() for f in CATALOG_SCHEMA.fields}


def catalog(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "product_catalog")


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in _FLOATS else f"({c} IS NULL)"


def _filled_sql(nan_as_missing: bool) -> str:
    """SELECT list of the filled catalog; optionally NaN turned into null first."""
    cols = []
    for c in CATALOG_COLUMNS:
        if c == "discount":
            cols.append("CASE WHEN discount IS NULL OR isnan(discount) THEN 0.0 ELSE discount END AS discount")
        elif c in CATALOG_TEXT_FILL_COLUMNS:
            cols.append(f"coalesce({c}, 'Not Available') AS {c}")
        elif c in _FLOATS and nan_as_missing:
            cols.append(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}")
        else:
            cols.append(c)
    return ", ".join(cols)


_CLEANED_CTE = f"cleaned AS (SELECT DISTINCT {_filled_sql(True)} FROM product_catalog)"


# --- profiles -------------------------------------------------------------------------------

PROFILE_SHAPE_SQL = "SELECT count(*) AS row_count, CAST(10 AS INTEGER) AS column_count FROM product_catalog"


def profile_shape(spark: SparkSession, root: str) -> DataFrame:
    return profile.shape(catalog(spark, root))


PROFILE_INFO_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS column_position, '{c}' AS column_name, '{_TYPES[c]}' AS spark_type, "
    f"count(*) FILTER (WHERE NOT {_missing_sql(c)}) AS non_null FROM product_catalog"
    for i, c in enumerate(CATALOG_COLUMNS)
)


def profile_info(spark: SparkSession, root: str) -> DataFrame:
    return profile.info(catalog(spark, root))


PROFILE_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'before' AS stage, '{c}' AS column_name, count(*) FILTER (WHERE {_missing_sql(c)}) AS missing "
     f"FROM product_catalog" for c in CATALOG_COLUMNS]
    + [f"SELECT 'after' AS stage, '{c}' AS column_name, count(*) FILTER (WHERE {_missing_sql(c)}) AS missing "
       f"FROM (SELECT {_filled_sql(False)} FROM product_catalog)" for c in CATALOG_COLUMNS]
)


def profile_null_counts(spark: SparkSession, root: str) -> DataFrame:
    raw = catalog(spark, root)
    return profile.null_counts(raw, "before").unionByName(profile.null_counts(cleaning.fill_catalog(raw), "after"))


PROFILE_DUPLICATE_COUNT_SQL = f"""
WITH filled AS (SELECT {_filled_sql(False)} FROM product_catalog),
deduplicated AS (SELECT DISTINCT * FROM filled)
SELECT 'raw' AS stage, count(*) AS row_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_catalog)) AS duplicate_rows
FROM product_catalog
UNION ALL
SELECT 'filled', count(*), count(*) - (SELECT count(*) FROM deduplicated) FROM filled
UNION ALL
SELECT 'deduplicated', count(*), CAST(0 AS BIGINT) FROM deduplicated
"""


def profile_duplicate_count(spark: SparkSession, root: str) -> DataFrame:
    """Row and duplicate counts of the raw, filled and deduplicated catalog."""
    raw = catalog(spark, root)
    filled = cleaning.fill_catalog(raw)
    stages = [("raw", raw), ("filled", filled), ("deduplicated", duplicates.distinct_rows(filled))]
    parts = [duplicates.duplicate_count(df).select(F.lit(name).alias("stage"), "*") for name, df in stages]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CATALOG_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS column_position, '{c}' AS column_name, '{_TYPES[c]}' AS spark_type, "
    f"count(*) FILTER (WHERE NOT {_missing_sql(c)}) AS present, "
    f"count(*) FILTER (WHERE {_missing_sql(c)}) AS missing, count(*) AS rows_total, "
    f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_catalog)) AS duplicate_rows "
    f"FROM product_catalog"
    for i, c in enumerate(CATALOG_COLUMNS)
)


def catalog_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.table_profile(catalog(spark, root))


_DESCRIBED = ["product_id", "initial_price", "discount", "rating"]

PROFILE_DESCRIBE_SQL = f"""
WITH v AS (
{chr(10).join(f"    {'UNION ALL ' if i else ''}SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS x FROM product_catalog"
              for i, c in enumerate(_DESCRIBED))}
),
present AS (SELECT * FROM v WHERE x IS NOT NULL AND NOT isnan(x)),
names AS (SELECT * FROM (VALUES {", ".join(f"('{c}', {i})" for i, c in enumerate(_DESCRIBED))}) t(column_name, pos)),
stats AS (
    SELECT column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS mn,
           quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
           max(x) AS mx
    FROM present GROUP BY column_name
)
SELECT names.column_name, coalesce(n, 0) AS count, mean, CASE WHEN n >= 2 THEN std END AS std,
       mn AS min, q25, q50, q75, mx AS max
FROM names LEFT JOIN stats ON names.column_name = stats.column_name
ORDER BY pos
"""


def profile_describe(spark: SparkSession, root: str) -> DataFrame:
    return profile.describe(catalog(spark, root), _DESCRIBED)


def approx_catalog_quartiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of price, discount and rating; rank error at most count / accuracy."""
    values = long_values(catalog(spark, root), ["initial_price", "discount", "rating"])
    approx = approx_quantiles(values, [0.25, 0.5, 0.75], accuracy)
    names = spark.createDataFrame(
        [("initial_price", 0), ("discount", 1), ("rating", 2)], "column_name string, _pos int"
    )
    return (
        names.join(approx, "column_name", "left")
        .select(
            "column_name",
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
            *[F.col("quantiles")[i].cast("double").alias(n) for i, n in enumerate(["q25", "q50", "q75"])],
            "_pos",
        )
        .orderBy("_pos")
        .drop("_pos")
    )


# --- cleaning steps -------------------------------------------------------------------------

FILL_NUMERIC_SQL = "SELECT " + ", ".join(
    "CASE WHEN discount IS NULL OR isnan(discount) THEN 0.0 ELSE discount END AS discount" if c == "discount" else c
    for c in CATALOG_COLUMNS
) + " FROM product_catalog"


def fill_numeric(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.fill_discount(catalog(spark, root))


FILL_TEXT_SQL = "SELECT " + ", ".join(
    f"coalesce({c}, 'Not Available') AS {c}" if c in CATALOG_TEXT_FILL_COLUMNS else c for c in CATALOG_COLUMNS
) + " FROM product_catalog"


def fill_text(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.fill_text(catalog(spark, root))


DROP_DUPLICATES_SQL = "SELECT DISTINCT * FROM product_catalog"


def drop_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return duplicates.distinct_rows(catalog(spark, root))


# Quantity from the first 32 bits of md5('<seed>:<product_id>'), 1 to 5.
def _quantity_sql(seed: int) -> str:
    return (f"CAST(1 + (('0x' || substr(md5('{seed}:' || coalesce(CAST(product_id AS VARCHAR), '')), 1, 8))"
            f"::BIGINT % 5) AS INTEGER)")


RANDOM_QUANTITY_SQL = f"SELECT *, {_quantity_sql(42)} AS quantity FROM product_catalog"


def random_quantity(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    return cleaning.with_quantity(catalog(spark, root), seed)


DERIVE_TOTAL_AMOUNT_SQL = """
SELECT *, CAST(1 + product_id % 5 AS INTEGER) AS quantity,
       CASE WHEN isnan(initial_price) THEN NULL ELSE initial_price * CAST(1 + product_id % 5 AS INTEGER) END
           AS total_amount
FROM product_catalog
"""

CLEAN_CATALOG_SQL = f"""
WITH {_CLEANED_CTE}
SELECT *, {_quantity_sql(42)} AS quantity,
       initial_price * {_quantity_sql(42)} AS total_amount
FROM cleaned
"""

# --- side views and reports -----------------------------------------------------------------

SELECT_COLUMNS_SQL = "SELECT product_id, title, category, initial_price, discount, rating FROM product_catalog"


def select_columns(spark: SparkSession, root: str) -> DataFrame:
    return catalog(spark, root).select("product_id", "title", "category", "initial_price", "discount", "rating")


FILTER_HIGH_RATED_SQL = "SELECT * FROM product_catalog WHERE rating >= 4.0 AND NOT isnan(rating)"


def filter_high_rated(spark: SparkSession, root: str, min_rating: float = 4.0) -> DataFrame:
    df = catalog(spark, root)
    return df.where(nan_as_null(df, "rating") >= F.lit(float(min_rating)))


FILTER_DISCOUNTED_SQL = "SELECT * FROM product_catalog WHERE discount > 50 AND NOT isnan(discount)"


def filter_discounted(spark: SparkSession, root: str, above: float = 50) -> DataFrame:
    df = catalog(spark, root)
    return df.where(nan_as_null(df, "discount") > F.lit(float(above)))


MEAN_RATING_SQL = f"WITH {_CLEANED_CTE} SELECT avg(rating) AS avg_rating FROM cleaned"


def mean_rating(spark: SparkSession, root: str) -> DataFrame:
    cleaned = cleaning.cleaned_for_reports(catalog(spark, root))
    return cleaned.agg(F.avg(F.col("rating")).alias("avg_rating"))


TOP_CATEGORIES_SQL = f"""
WITH {_CLEANED_CTE}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, category) AS INTEGER) AS rank, category, count(*) AS count
FROM cleaned WHERE category IS NOT NULL
GROUP BY category ORDER BY count(*) DESC, category LIMIT 10
"""


def top_categories(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent categories of the cleaned catalog, ties by name."""
    cleaned = cleaning.cleaned_for_reports(catalog(spark, root))
    counts = cleaned.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("count")
    )
    return ordering.top_k(counts, "count", n, tie_break=["category"], cols=["category", "count"])


TOP_PRICED_PRODUCTS_SQL = f"""
WITH {_CLEANED_CTE}
SELECT CAST(row_number() OVER (ORDER BY initial_price DESC NULLS LAST, product_id, title) AS INTEGER) AS rank,
       product_id, title, initial_price
FROM cleaned ORDER BY initial_price DESC NULLS LAST, product_id, title LIMIT 10
"""


def top_priced_products(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    cleaned = cleaning.cleaned_for_reports(catalog(spark, root))
    return ordering.top_k(
        cleaned, "initial_price", k, tie_break=["product_id", "title"], cols=["product_id", "title", "initial_price"]
    )


_ALL_ASC = ", ".join(f"{c} ASC NULLS FIRST" for c in CATALOG_COLUMNS)
_ALL_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in CATALOG_COLUMNS)

HEAD_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_ALL_ASC}) AS INTEGER) AS position, *
FROM (SELECT * FROM product_catalog ORDER BY {_ALL_ASC} LIMIT 5)
ORDER BY position
"""


def head_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return ordering.head(catalog(spark, root), n=n)


TAIL_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_ALL_ASC}) AS INTEGER) AS position, *
FROM (SELECT * FROM product_catalog ORDER BY {_ALL_DESC} LIMIT 5)
ORDER BY position
"""


def tail_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return ordering.tail(catalog(spark, root), n=n)


_PRODUCT_ORDER = ("unit_price DESC NULLS LAST, product_id ASC NULLS LAST, product_name ASC NULLS LAST, "
                  "category ASC NULLS LAST, brand ASC NULLS LAST, stock_qty ASC NULLS LAST")

SORT_PRODUCTS_BY_PRICE_SQL = f"""
SELECT row_number() OVER (ORDER BY {_PRODUCT_ORDER}) AS position, *
FROM products ORDER BY position
"""


def sort_products_by_price(spark: SparkSession, root: str, ascending: bool = False) -> DataFrame:
    """Every product numbered by list price (dearest first), nulls last, then id and name.

    The remaining columns break any further ties so the numbering is stable.
    """
    products = load_table(spark, root, "products")
    price = F.col("unit_price")
    order = [price.asc_nulls_last() if ascending else price.desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in ["product_id", "product_name", "category", "brand", "stock_qty"]
    ]
    return ordering.with_position(products, order)


CSV_ROUND_TRIP_SQL = "SELECT " + ", ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if c in _FLOATS
    else (f"CASE WHEN {c} IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
          f"'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE {c} END AS {c}"
          if _TYPES[c] == "string" else c)
    for c in CATALOG_COLUMNS
) + " FROM product_catalog"

CSV_MISSING_TOKENS_SQL = CSV_ROUND_TRIP_SQL



def csv_round_trip(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the catalog as a headed CSV folder and read it back under the catalog schema.

    ``folder`` is a new path to write to; by default a fresh folder under the
    session's shared folder.
    """
    target = folder or scratch_path(spark, "catalog-csv")
    write_csv(catalog(spark, root), target)
    return read_csv(spark, target, schema=CATALOG_SCHEMA)
