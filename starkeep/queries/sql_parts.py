"""Shared SQL fragments for the DuckDB reference queries that define the expected results."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from starkeep.model import (
    DIM_ZONE,
    DIMENSIONS,
    FACT_TRIPS,
    STAR,
    TRIP_COLUMNS,
    TRIP_KEY,
    TRIP_VERSION_ORDER,
    StarTable,
)
from starkeep.operators.merge import MergeRule


def format_each(template: str, names: Iterable[object], separator: str = ", ") -> str:
    """Substitute each name for `{0}` in the template and join the results."""
    return separator.join(template.format(name) for name in names)


def money_sum(amount: str) -> str:
    """Return SQL that sums a monetary amount, treating nulls as 0."""
    return f"CAST(coalesce(sum({amount}), 0) AS DECIMAL(20, 2))"


def month(timestamp: str) -> str:
    """Return SQL that truncates a timestamp to the first day of its month."""
    return f"CAST(date_trunc('month', {timestamp}) AS DATE)"


def _union(template: str, names: Iterable[str]) -> str:
    return "(" + format_each(template, names, " UNION ALL ") + ")"


COLUMNS = ", ".join(TRIP_COLUMNS)
KEY = ", ".join(TRIP_KEY)
KEY_NOT_NULL = "(" + format_each("{0} IS NOT NULL", TRIP_KEY, " AND ") + ")"
TRIP_KEY_MATCH = format_each("s.{0} IS NOT DISTINCT FROM i.{0}", TRIP_KEY, " AND ")

# Unions of both trip feeds: plain, labelled by `feed`, and with the fact table by `table_name`.
FEED_TRIPS = _union(f"SELECT {COLUMNS} FROM {{0}}", FACT_TRIPS.feeds)
LABELLED_FEED_TRIPS = _union(
    f"SELECT '{{0}}' AS feed, {COLUMNS} FROM {{0}}", FACT_TRIPS.feeds
)
TRIP_TABLES = _union(
    f"SELECT '{{0}}' AS table_name, {COLUMNS} FROM {{0}}",
    (*FACT_TRIPS.feeds, FACT_TRIPS.name),
)


def deduplicated(trips: str = FEED_TRIPS) -> str:
    """Return SQL that keeps the latest version of each trip, by `TRIP_VERSION_ORDER`."""
    order_by = format_each("{0} DESC NULLS LAST", TRIP_VERSION_ORDER)
    return f"(FROM {trips} QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY {order_by}) = 1)"


def join_condition(rule: MergeRule = FACT_TRIPS.rule) -> str:
    """Return the condition that joins incoming row `i` to stored row `s` on the merge key."""
    equals_op = "IS NOT DISTINCT FROM" if rule.null_safe else "="
    return format_each(f"s.{{0}} {equals_op} i.{{0}}", rule.key, " AND ")


def changed(rule: MergeRule = FACT_TRIPS.rule) -> str:
    """Return the condition under which incoming row `i` updates its matching stored row `s`."""
    not_equals_op = "IS DISTINCT FROM" if rule.null_safe else "<>"
    return (
        "coalesce("
        + format_each(f"s.{{0}} {not_equals_op} i.{{0}}", rule.compared, " OR ")
        + ", false)"
    )


def classified(
    stored: str = "fact_trips",
    incoming: str = deduplicated(),
    rule: MergeRule = FACT_TRIPS.rule,
) -> str:
    """Return SQL for the merge result with `action`. Both tables need the same column order."""
    on = join_condition(rule)
    return f"""(
        WITH merge_stored AS (FROM {stored}), merge_incoming AS (FROM {incoming})
        SELECT i.*, 'insert' AS action FROM merge_incoming i ANTI JOIN merge_stored s ON {on}
        UNION ALL
        SELECT i.*, 'update' FROM merge_stored s JOIN merge_incoming i ON {on} AND {changed(rule)}
        UNION ALL
        SELECT s.*, 'noop' FROM merge_stored s JOIN merge_incoming i ON {on} AND NOT {changed(rule)}
        UNION ALL
        SELECT s.*, 'keep' FROM merge_stored s ANTI JOIN merge_incoming i ON {on})"""


def merged(
    stored: str = "fact_trips",
    incoming: str = deduplicated(),
    rule: MergeRule = FACT_TRIPS.rule,
) -> str:
    """Return SQL for the merge result without the `action` column."""
    return f"(SELECT * EXCLUDE (action) FROM {classified(stored, incoming, rule)})"


def table_columns(table: StarTable) -> list[str]:
    """Return the column names of a stored table."""
    return list(
        TRIP_COLUMNS if table is FACT_TRIPS else (*table.rule.key, *table.rule.compared)
    )


def view_name(table: StarTable) -> str:
    """Return the name of the extract file that contains a stored table."""
    return table.name if table in (DIM_ZONE, FACT_TRIPS) else "dim_codes"


def extract_table(table: StarTable) -> str:
    """Return SQL that selects a stored table from the extract."""
    where_clause = (
        f" WHERE dim_name = '{table.name}'" if view_name(table) == "dim_codes" else ""
    )
    return f"(SELECT {', '.join(table_columns(table))} FROM {view_name(table)}{where_clause})"


def refused(dimension: StarTable, feed: str = "") -> str:
    """Return SQL that checks whether a feed has duplicates of an existing dimension key.

    `feed` defaults to the dimension's own feed.
    """
    (key,) = dimension.rule.key
    return f"""EXISTS (
        SELECT 1 FROM {feed or dimension.feeds[0]}
        WHERE {key} IN (SELECT {key} FROM {extract_table(dimension)})
        GROUP BY {key} HAVING count(*) > 1)"""


def refreshed_dimension(dimension: StarTable, feed: str = "") -> str:
    """Return SQL for a refreshed dimension, with an `action` column."""
    incoming = f"(SELECT {', '.join(table_columns(dimension))} FROM {feed or dimension.feeds[0]})"
    return _classified_unless_blocked(
        refused(dimension, feed), extract_table(dimension), incoming, dimension.rule
    )


def star_refresh_ctes(feed_overrides: Mapping[str, str] | None = None) -> str:
    """Build the CTEs for a refresh of the whole star schema, optionally overriding feeds.

    `new_<table>` holds each refreshed table, with `action`. `merges` has one row per table.
    """
    feeds = {table: (feed_overrides or {}).get(table.name, "") for table in DIMENSIONS}
    blocked = (
        "(" + " OR ".join(refused(table, feeds[table]) for table in DIMENSIONS) + ")"
    )
    table_queries = {
        table: refreshed_dimension(table, feeds[table]) for table in DIMENSIONS
    }
    table_queries[FACT_TRIPS] = _classified_unless_blocked(
        blocked, "fact_trips", deduplicated(), FACT_TRIPS.rule
    )
    status = {t: f"if({refused(t, feeds[t])}, 'refused', 'merged')" for t in DIMENSIONS}
    status[FACT_TRIPS] = f"if({blocked}, 'skipped', 'merged')"
    merge_stats = " UNION ALL ".join(
        f"""SELECT '{table.name}' AS table_name, {status[table]} AS status, {blocked} AS blocked,
            (SELECT count(*) FROM {extract_table(table)}) AS rows_before, count(*) AS rows_after,
            count(*) FILTER (action = 'insert') AS inserted,
            count(*) FILTER (action = 'update') AS updated,
            count(*) FILTER ({format_each("{0} IS NULL", table.rule.key, " OR ")}) AS null_key_rows
        FROM new_{table.name}"""
        for table in table_queries
    )
    ctes = [f"new_{table.name} AS {query}" for table, query in table_queries.items()]
    return ", ".join([*ctes, f"merges AS ({merge_stats})"])


# `suite_items` has one row per expectation, plus one for each malformed or empty suite file.
SUITE_ITEMS = """
    suite_lists AS (
        SELECT branch, file_name,
            CASE WHEN json_type(document, '$.expectations') = 'ARRAY'
                 THEN json_extract(document, '$.expectations[*]') END AS items
        FROM (SELECT *, if(json_valid(body), body, '0') AS document FROM check_suites)
        WHERE ends_with(file_name, '.data.expectations.json')),
    suite_files AS (
        SELECT *, coalesce(len([1 FOR e IN items IF json_type(e) <> 'OBJECT']) > 0, true) AS broken
        FROM suite_lists),
    suite_items AS (
        SELECT branch, file_name, CAST(item_no AS INT) AS item_no,
            if((item ->> 'expectation_type') IN (
                'expect_column_to_exist', 'expect_column_values_to_be_of_type',
                'expect_column_values_to_be_unique', 'expect_table_row_count_to_be_between'),
                'ok', 'unknown_type') AS status,
            item ->> 'expectation_type' AS expectation_type,
            item ->> '$.kwargs.column' AS column_name,
            item ->> '$.kwargs.type_' AS type_name,
            if(json_type(item, '$.kwargs.min_value') LIKE '%BIGINT',
               TRY_CAST(item ->> '$.kwargs.min_value' AS BIGINT), NULL) AS min_value,
            if(json_type(item, '$.kwargs.max_value') LIKE '%BIGINT',
               TRY_CAST(item ->> '$.kwargs.max_value' AS BIGINT), NULL) AS max_value
        FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS item_no
              FROM suite_files WHERE NOT broken)
        UNION ALL BY NAME
        SELECT branch, file_name, 0 AS item_no, if(broken, 'broken', 'empty') AS status
        FROM suite_files WHERE broken OR len(items) = 0)"""


def validation_ctes(refreshed: bool = False) -> str:
    """Build the CTEs that validate the six stored tables against every branch's suites.

    Tables come from the extract, or from `star_refresh_ctes` if `refreshed` is set. `results` has
    one row per suite item, and `verdicts` has one per branch and table that has a suite.
    """
    relations = {
        table: f"new_{table.name}" if refreshed else extract_table(table)
        for table in STAR.values()
    }
    row_counts = " UNION ALL ".join(
        f"SELECT '{table.name}' AS table_name, count(*) AS row_count FROM {relations[table]}"
        for table in relations
    )
    column_stats = " UNION ALL ".join(
        f"""SELECT '{table.name}' AS table_name, '{column}' AS column_name,
            typeof(any_value(value)) AS data_type,
            CAST(coalesce(sum(n), 0) AS BIGINT) AS element_count,
            CAST(coalesce(sum(n) FILTER (value IS NULL), 0) AS BIGINT) AS missing_count,
            CAST(coalesce(sum(n) FILTER (value IS NOT NULL AND n > 1), 0) AS BIGINT)
                AS unexpected_count
        FROM (SELECT {column} AS value, count(*) AS n FROM {relations[table]} GROUP BY 1)"""
        for table in relations
        for column in table_columns(table)
    )
    return f"""{SUITE_ITEMS},
    table_columns AS (
        SELECT *, CASE split_part(data_type, '(', 1)
            WHEN 'INTEGER' THEN 'IntegerType' WHEN 'BIGINT' THEN 'LongType'
            WHEN 'DOUBLE' THEN 'DoubleType' WHEN 'DECIMAL' THEN 'DecimalType'
            WHEN 'VARCHAR' THEN 'StringType' WHEN 'TIMESTAMP' THEN 'TimestampNTZType'
            END AS observed_type
        FROM ({column_stats})),
    results AS (
        SELECT *, coalesce(CASE expectation_type
            WHEN 'expect_column_to_exist' THEN data_type IS NOT NULL
            WHEN 'expect_column_values_to_be_of_type' THEN observed_type = type_name
            WHEN 'expect_column_values_to_be_unique' THEN unexpected_count = 0
            WHEN 'expect_table_row_count_to_be_between'
                THEN coalesce(row_count >= min_value, true)
                 AND coalesce(row_count <= max_value, true)
            END, false) AS success
        FROM suite_items JOIN ({row_counts}) ON file_name = table_name || '.data.expectations.json'
        LEFT JOIN table_columns USING (table_name, column_name)),
    verdicts AS (
        SELECT branch, table_name,
            CAST(count(*) FILTER (item_no > 0) AS INT) AS evaluated,
            CAST(count(*) FILTER (item_no > 0 AND NOT success) AS INT) AS failed,
            CASE WHEN bool_or(status = 'broken') THEN 'error'
                 WHEN failed > 0 THEN 'failed' ELSE 'passed' END AS outcome
        FROM results GROUP BY branch, table_name)"""


def _classified_unless_blocked(
    blocked: str, stored: str, incoming: str, rule: MergeRule
) -> str:
    return f"""(
        FROM {classified(stored, incoming, rule)} WHERE NOT {blocked}
        UNION ALL SELECT *, 'keep' FROM {stored} WHERE {blocked})"""
