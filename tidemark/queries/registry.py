"""Registry queries for saving sources, registering and enabling tables, and listing their keys."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import dependencies
from tidemark.operators.skew import join_lookup
from tidemark.plans import replay_order
from tidemark.queries.common import (
    MATCHES_CTE,
    NET_OPERATION_SQL,
    PENDING_CTE,
    create_store,
    read,
    names_match_sql,
)
from tidemark.sources.tables import (
    AUTHORITIES,
    CATALOG,
    ENTITIES,
    ENTITY_KEYS,
    JOURNAL,
    REGISTRY_TABLES,
    REQUESTS,
    VERSION_LOG,
)

_LOCATION = ("server_name", "database_name")

_JUDGED = f"""requests AS (SELECT DISTINCT * FROM registration_requests),
judged AS (
    SELECT *, CASE
        WHEN server_name IS NOT NULL AND database_name IS NOT NULL
            AND rtrim(server_name, ' ') != '.'
            AND NOT EXISTS (FROM source_tables s WHERE {names_match_sql("r", "s", "server_name")}) THEN 51001
        WHEN coalesce(
            (SELECT bool_or(NOT {names_match_sql("r", "a", "name")}) FROM authorities a
             WHERE {names_match_sql("r", "a", *_LOCATION)}),
            (SELECT first(NOT {names_match_sql("r", "q", "name")} ORDER BY q.request_id) FROM requests q
             WHERE q.name IS NOT NULL AND {names_match_sql("r", "q", *_LOCATION)})) THEN 51003
        WHEN name IS NULL
            OR NOT EXISTS (FROM source_tables s WHERE {names_match_sql("r", "s", *_LOCATION)}) THEN 51000
        END AS error_number
    FROM requests r)"""

_REFERENCES = """refs AS (
    SELECT DISTINCT server_name, database_name, source, table_no
    FROM (SELECT server_name, database_name, table_no AS source,
            unnest(foreign_keys).ref_table_no AS table_no FROM source_tables)
    SEMI JOIN source_tables USING (server_name, database_name, table_no)
    WHERE source != table_no),
sizes AS (SELECT server_name, database_name, count(*) AS size FROM source_tables GROUP BY ALL)"""


def _quote_identifier_sql(name: str) -> str:
    return f"'[' || replace({name}, ']', ']]') || ']'"


VALIDATE_AUTHORITY_REQUESTS_SQL = (
    f"WITH {_JUDGED} SELECT request_id, error_number FROM judged"
)


# New IDs are generated by the library, so they are null here.
SAVED_AUTHORITIES_WITHOUT_NEW_IDS_SQL = f"""
WITH {_JUDGED},
asked AS (
    SELECT first(name ORDER BY request_id) AS name, first(judged ORDER BY request_id) AS opening,
        last(judged ORDER BY request_id) AS closing
    FROM judged WHERE error_number IS NULL GROUP BY upper(rtrim(name, ' ')))
SELECT authority_id, coalesce(a.name, n.name) AS name,
    if(n.name IS NULL, server_name, closing.server_name) AS server_name,
    if(n.name IS NULL, database_name, closing.database_name) AS database_name,
    if(n.name IS NULL, endpoint, closing.endpoint) AS endpoint,
    if(n.name IS NULL, broker, closing.broker) AS broker,
    if(a.name IS NULL, opening.retention_hours, retention_hours) AS retention_hours,
    coalesce(active, opening.endpoint IS NOT NULL AND opening.broker IS NOT NULL) AS active,
    CASE WHEN a.name IS NULL THEN 'inserted' WHEN n.name IS NULL THEN 'kept' ELSE 'updated' END
        AS action
FROM authorities a FULL JOIN asked n ON {names_match_sql("a", "n", "name")}"""


REGISTERED_ENTITIES_WITHOUT_NEW_IDS_SQL = f"""
WITH entries AS (
    SELECT authority_id, string_split(trim(unnest(string_split(table_list, ',')), ' '), '.') AS half
    FROM registration_requests r JOIN authorities a ON {names_match_sql("r", "a", "name")})
SELECT *, false AS added FROM entities
UNION ALL
SELECT NULL, *, false, 0, true FROM (
    SELECT authority_id, upper(rtrim(half[1], ' ')), upper(rtrim(half[2], ' ')) FROM entries
    WHERE len(half) = 2 AND half[1] != '' AND half[2] != ''
    EXCEPT
    SELECT authority_id, upper(rtrim(schema_name, ' ')), upper(rtrim(name, ' ')) FROM entities)"""


ENABLE_AUTHORITIES_SQL = f"""
WITH {MATCHES_CTE},
facts AS (
    SELECT authority_id, retention_hours,
        (SELECT bool_or(tracked) FROM source_tables s WHERE {names_match_sql("a", "s", *_LOCATION)}) AS is_on,
        (SELECT count(DISTINCT (server_name, database_name, table_no)) FROM matches m
         WHERE m.authority_id = a.authority_id AND NOT tracked) AS switched,
        (SELECT count(DISTINCT entity_id) FROM matches m
         WHERE m.authority_id = a.authority_id) AS found,
        (SELECT count(*) FROM entities e WHERE e.authority_id = a.authority_id) AS registered
    FROM authorities a)
SELECT authority_id,
    CASE WHEN is_on THEN 'already_on' WHEN NOT is_on THEN 'switched_on' ELSE 'not_found' END
        AS status,
    if(status = 'switched_on', retention_hours, NULL) AS applied_retention,
    switched AS tables_switched_on, found AS entities_found, registered - found AS entities_missing
FROM facts"""


DISABLE_AUTHORITIES_SQL = f"""
WITH still_tracked AS (
    FROM source_tables s WHERE tracked
        AND NOT EXISTS (FROM authorities a WHERE NOT active AND {names_match_sql("a", "s", *_LOCATION)})),
owned AS (
    SELECT authority_id, count(*) FILTER (active) AS flags,
        sum((SELECT count(*) FROM change_journal j WHERE j.entity_id = e.entity_id)) AS changes,
        sum((SELECT count(*) FROM version_log v WHERE v.entity_id = e.entity_id)) AS runs
    FROM entities e GROUP BY authority_id)
SELECT authority_id, NOT active AS disabled,
    if(active, 0, coalesce(changes, 0))::BIGINT AS purged_rows,
    if(active, coalesce(changes, 0), 0)::BIGINT AS journal_rows,
    if(active, coalesce(flags, 0), 0) AS active_entities,
    (SELECT count(*) FROM still_tracked s WHERE {names_match_sql("a", "s", *_LOCATION)}) AS tracked_tables,
    coalesce(runs, 0)::BIGINT AS logged_runs
FROM authorities a LEFT JOIN owned USING (authority_id)"""


PRIMARY_KEY_LISTS_SQL = f"""
SELECT entity_id, count(column_name)::INT AS key_count,
    string_agg(column_name, ', ' ORDER BY entity_key_id) AS key_list,
    string_agg({_quote_identifier_sql("column_name")}, ', ' ORDER BY entity_key_id) AS quoted_list
FROM entities LEFT JOIN entity_keys USING (entity_id) GROUP BY entity_id"""


FOREIGN_KEY_LISTS_SQL = f"""
WITH entries AS (
    SELECT server_name, database_name, table_no, unnest(foreign_keys, recursive := true)
    FROM source_tables),
targets AS (
    SELECT server_name, database_name, table_no AS ref_table_no,
        {_quote_identifier_sql("schema_name")} || '.' || {_quote_identifier_sql("name")} AS ref_table
    FROM source_tables)
SELECT server_name, database_name, table_no, fk_name, ref_table_no, ref_table,
    string_agg({_quote_identifier_sql("column_name")}, ',' ORDER BY ordinal, column_name, ref_column_name)
        AS column_list,
    string_agg({_quote_identifier_sql("ref_column_name")}, ',' ORDER BY ordinal, column_name, ref_column_name)
        AS ref_column_list
FROM (FROM entries WHERE COLUMNS(*) IS NOT NULL)
LEFT JOIN targets USING (server_name, database_name, ref_table_no) GROUP BY ALL"""


def truncation_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return a child-first truncation order per database, flagging tables blocked by cycles."""
    return dependencies.truncation_order(CATALOG.read(spark, folder))


# A path with as many edges as the database has tables must contain a cycle.
TRUNCATION_ORDER_SQL = f"""
WITH RECURSIVE {_REFERENCES},
walks AS (
    SELECT server_name, database_name, table_no, size, 0 AS steps
    FROM source_tables JOIN sizes USING (server_name, database_name)
    UNION
    SELECT server_name, database_name, refs.table_no, size, steps + 1
    FROM walks JOIN refs USING (server_name, database_name)
    WHERE source = walks.table_no AND steps < size)
SELECT server_name, database_name, table_no, count(DISTINCT source) AS referrers,
    nullif(max(steps), max(size))::INT AS wave
FROM walks LEFT JOIN refs USING (server_name, database_name, table_no) GROUP BY ALL"""


def tracking_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Find the untracked dependencies of tracked tables, which a consistent feed also requires."""
    return dependencies.tracking_closure(CATALOG.read(spark, folder))


TRACKING_CLOSURE_SQL = f"""
WITH RECURSIVE {_REFERENCES},
walks AS (
    SELECT server_name, database_name, table_no, size, 0 AS steps, table_no AS origin
    FROM source_tables JOIN sizes USING (server_name, database_name) WHERE tracked
    UNION
    SELECT server_name, database_name, refs.table_no, size, steps + 1, origin
    FROM walks JOIN refs USING (server_name, database_name)
    WHERE source = walks.table_no AND steps < size)
SELECT server_name, database_name, table_no, schema_name, name, min(steps) AS hops,
    first(origin ORDER BY steps, origin) AS nearest_table_no
FROM walks JOIN source_tables USING (server_name, database_name, table_no)
WHERE NOT tracked GROUP BY ALL"""


def order_changes_for_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Order each source's pending net changes into batches that respect foreign key constraints."""
    return replay_order.plan_replay(
        create_store(spark, folder, *REGISTRY_TABLES, JOURNAL, VERSION_LOG)
    )


ORDER_CHANGES_FOR_REPLAY_SQL = f"""
WITH RECURSIVE {_REFERENCES}, {PENDING_CTE}, {MATCHES_CTE},
walks AS (
    SELECT server_name, database_name, table_no, size, 0 AS steps
    FROM source_tables JOIN sizes USING (server_name, database_name)
    UNION
    SELECT server_name, database_name, source, size, steps + 1
    FROM walks JOIN refs USING (server_name, database_name, table_no) WHERE steps < size),
levels AS (
    SELECT server_name, database_name, table_no, nullif(max(steps), max(size))::INT AS level
    FROM walks GROUP BY ALL),
placed AS (
    SELECT m.authority_id, entity_id,
        first(level ORDER BY table_no, server_name, database_name) AS level
    FROM matches m JOIN levels USING (server_name, database_name, table_no)
    JOIN entities USING (entity_id) WHERE active GROUP BY ALL),
netted AS (
    SELECT authority_id, entity_id, row_key, max(version) AS version,
        {NET_OPERATION_SQL} AS operation, level
    FROM pending JOIN placed USING (entity_id) GROUP BY ALL)
SELECT *, IF(level IS NULL, NULL, dense_rank() OVER (
    PARTITION BY authority_id, level IS NULL
    ORDER BY operation = 'D', IF(operation = 'D', -level, level)))::INT AS batch_no
FROM netted"""
