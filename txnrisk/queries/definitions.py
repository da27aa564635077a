"""SQL expressions and CTEs shared by the reference queries."""

from txnrisk.schema import PCA_COLUMNS, CSV_HEADER, NUMERIC_COLUMNS

COMPONENT_LIST = ", ".join(PCA_COLUMNS)


def percent_sql(numerator: str, denominator: str, digits: int = 4) -> str:
    """Return a SQL expression for a percentage, rounded half up using integer arithmetic."""
    scale = 10**digits
    scaled_with_guard_digit = (
        f"({numerator})::HUGEINT * {1000 * scale} // nullif({denominator}, 0)"
    )
    return f"(({scaled_with_guard_digit} + 5) // 10) / {scale}.0::DOUBLE"


def count_sql(condition: str) -> str:
    """Return a SQL expression that counts the rows matching a condition."""
    return f"count(*) FILTER ({condition})"


def featured_sql(cte_name: str, source: str) -> str:
    """Return a CTE that adds the engineered features and the amount bucket to ``source``."""
    return f"""{cte_name} AS (
    SELECT *,
        floor(time_sec / 3600)::BIGINT AS elapsed_hour,
        (elapsed_hour % 24 + 24) % 24 AS hour_of_day,
        if(time_sec < 86400, 1, 2) AS day_number,
        if(hour_of_day < 6, 1, 0) AS is_night,
        CASE WHEN amount > -1 THEN ln(1 + amount) END AS amount_log,
        if(amount < 10, 1, 0) AS is_small_amount,
        if(amount > 1000, 1, 0) AS is_large_amount,
        ['1. Under $10', '2. $10 - $50', '3. $50 - $100',
         '4. $100 - $500', '5. $500 - $1000', '6. Over $1000'
        ][6 - len([edge FOR edge IN [10, 50, 100, 500, 1000] IF amount < edge])] AS amount_bucket
    FROM {source})"""


FRAUD_COUNT_EXPR = count_sql("class_label = 1")
LEGIT_COUNT_EXPR = count_sql("class_label = 0")

VOLUME_AND_RATE_EXPRS = f"""count(*) AS total_txns, {FRAUD_COUNT_EXPR} AS fraud_count,
    {percent_sql(FRAUD_COUNT_EXPR, "count(*)")} AS fraud_rate_pct"""

CLASS_WEIGHT_EXPR = f"""count(*) OVER ()
    / (2 * nullif(if(class_label = 1, {FRAUD_COUNT_EXPR} OVER (), {LEGIT_COUNT_EXPR} OVER ()), 0)) AS class_weight"""

PAYMENTS_CTE = featured_sql("payments", "card_transactions")

IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in NUMERIC_COLUMNS)

USABLE_CTE = f"""{PAYMENTS_CTE},
usable AS (FROM payments WHERE class_label IN (0, 1) AND amount > -1 AND {IS_COMPLETE})"""

LABELLED_SCORES_CTE = (
    "judged AS (FROM score_log WHERE score IS NOT NULL AND class_label IN (0, 1))"
)

IS_NUMBER = r"""(regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND coalesce(isfinite(try_cast(field AS DOUBLE)), false))"""

SPLIT_LINES_CTE = """split_lines AS (
    SELECT *, [trim(field, ' "') FOR field IN string_split(line_text, ',')] AS fields,
        line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header
    FROM txn_csv_lines),
headers AS (SELECT file_name, fields AS names FROM split_lines WHERE is_header)"""

_TYPED_FIELD_EXPRS = ", ".join(
    f"try_cast(fields[{index}] AS DOUBLE) AS {name}"
    for index, name in enumerate(NUMERIC_COLUMNS, 1)
)

CHECKED_LINES_CTE = f"""{SPLIT_LINES_CTE},
files AS (
    SELECT file_name,
        lower(array_to_string(names, ',')) = '{",".join(CSV_HEADER).lower()}' AS accepted
    FROM headers),
checked AS (
    SELECT *, CASE
        WHEN NOT accepted THEN 'bad_header'
        WHEN len(fields) <> 31 THEN 'field_count'
        WHEN len([1 FOR field IN fields[1:30] IF field <> '' AND NOT {IS_NUMBER}]) > 0
            THEN 'bad_number'
        WHEN fields[31] NOT IN ('', '0', '1') THEN 'bad_label' END AS reason
    FROM split_lines JOIN files USING (file_name)
    WHERE line_text <> '' AND NOT (accepted AND is_header)),
good_lines AS (
    SELECT {_TYPED_FIELD_EXPRS}, try_cast(fields[31] AS INTEGER) AS class_label, file_name
    FROM checked WHERE reason IS NULL)"""
