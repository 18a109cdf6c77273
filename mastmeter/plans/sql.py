"""Shared DuckDB subqueries for the plans' SQL."""


def floor_sql(expr: str, step: int) -> str:
    return f"({expr} - ({expr} % {step} + {step}) % {step})"


def to_timestamp_sql(seconds: str) -> str:
    return f"make_timestamp(({seconds})::BIGINT * 1000000)"


def window_sql(window_seconds: int, epoch_expr: str = "timestamp") -> str:
    return to_timestamp_sql(floor_sql(epoch_expr, window_seconds))


def normalize_text_sql(text: str) -> str:
    return f"translate(trim({text}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def percentile_sql(value: str, percent: int) -> str:
    """Build the nearest-rank percentile: the smallest value with at least `percent`% of the group at or below it."""
    return f"list({value} ORDER BY {value})[(count(*) * {percent} + 99) // 100]"


def _is_integer_sql(field: str) -> str:
    json_type = f"coalesce(json_type(object, '$.{field}'), 'NULL')"
    fits_bigint = f"try_cast(object ->> '$.{field}' AS BIGINT) IS NOT NULL"
    return f"({json_type} = 'NULL' OR {json_type} IN ('BIGINT', 'UBIGINT') AND {fits_bigint})"


DAY_SQL = f"{to_timestamp_sql('timestamp')}::DATE"
ARRIVAL_SECOND_SQL = f"{floor_sql('epoch_us(arrived_at)', 1000000)} // 1000000"

DECODED_SQL = f"""(
    WITH texts AS (SELECT *, try(decode(value)) AS text FROM usage_topic),
    documents AS (SELECT *, CASE WHEN json_valid(text) THEN text END AS document FROM texts),
    objects AS (SELECT *, CASE WHEN json_type(document) = 'OBJECT' THEN document END AS object FROM documents),
    judged AS (
        SELECT *, object IS NOT NULL AND {_is_integer_sql("timestamp")} AND {_is_integer_sql("bytes")} AS readable
        FROM objects),
    messages AS (SELECT *, CASE WHEN readable THEN object END AS message FROM judged)
    SELECT partition_id, record_offset, make_timestamp(epoch_us(arrived_at)) AS arrived_at, value,
           object IS NOT NULL AS is_object, readable,
           (message ->> '$.timestamp')::BIGINT AS timestamp, message ->> '$.app' AS app, message ->> '$.id' AS id,
           message ->> '$.antenna_id' AS antenna_id, (message ->> '$.bytes')::BIGINT AS bytes
    FROM messages)"""

EDITS_SQL = """(
    SELECT * REPLACE (make_timestamp(epoch_us(edited_at)) AS edited_at) FROM user_edits WHERE id IS NOT NULL)"""

LATEST_EDITS_SQL = f"""(
    SELECT * FROM {EDITS_SQL} QUALIFY row_number() OVER (PARTITION BY id ORDER BY edited_at DESC, edit_id DESC) = 1)"""

STORED_5M_SQL = "(SELECT make_timestamp(epoch_us(timestamp)) AS timestamp, id, value, type FROM stored_bytes_5m)"
STORED_HOURLY_SQL = STORED_5M_SQL.replace("stored_bytes_5m", "stored_bytes_hourly")


def deduplicate_users_sql(users: str) -> str:
    return f"""(
    SELECT id, name, email, quota FROM {users} WHERE id IS NOT NULL
    WINDOW best_first AS (PARTITION BY id ORDER BY quota DESC NULLS LAST, email NULLS LAST, name NULLS LAST)
    QUALIFY row_number() OVER best_first = 1)"""


NEW_USERS_SQL = f"(SELECT * FROM {deduplicate_users_sql('user_signups')} ANTI JOIN user_metadata USING (id))"


def metered_sql(messages: str, users: str = "user_metadata") -> str:
    return f"(SELECT m.*, u.email, u.quota FROM {messages} m JOIN {users} u USING (id) WHERE timestamp IS NOT NULL)"


METERED_ARCHIVE_SQL = metered_sql("usage_archive")
METERED_TOPIC_SQL = metered_sql(DECODED_SQL)
KNOWN_USER_MESSAGES_SQL = f"(SELECT * FROM {DECODED_SQL} SEMI JOIN user_metadata USING (id) WHERE timestamp IS NOT NULL)"

# The watermark, in epoch seconds, once the whole topic has been read.
WATERMARK_SQL = f"(SELECT max(timestamp) - 60 FROM {KNOWN_USER_MESSAGES_SQL})"


def closed_window_messages_sql(messages: str, window_seconds: int) -> str:
    """Build a subquery selecting the messages whose window is closed at the final watermark."""
    return f"(SELECT * FROM {messages} WHERE {floor_sql('timestamp', window_seconds)} + {window_seconds} <= {WATERMARK_SQL})"


def explode_by_metric_sql(messages: str) -> str:
    return f"""(
    SELECT * EXCLUDE (id), unnest([app, antenna_id, id]) AS id,
           unnest(['app_total_bytes', 'antenna_total_bytes', 'user_total_bytes']) AS type
    FROM {messages})"""


def totals_sql(messages: str, window_seconds: int) -> str:
    return f"""
    SELECT {window_sql(window_seconds)} AS timestamp, id, sum(bytes)::BIGINT AS value, type
    FROM {explode_by_metric_sql(messages)} GROUP BY ALL"""


def breaches_sql(metered: str) -> str:
    return f"""
    SELECT email, sum(bytes)::BIGINT AS usage, quota, {window_sql(3600)} AS timestamp
    FROM {metered} GROUP BY 1, 3, 4 HAVING sum(bytes) > quota"""


HANDOVERS_SQL = """(
    SELECT id, timestamp, lag(antenna_id) OVER path AS from_antenna, antenna_id AS to_antenna,
           timestamp - lag(timestamp) OVER path AS gap
    FROM (SELECT DISTINCT id, timestamp, antenna_id FROM usage_archive
          WHERE id IS NOT NULL AND timestamp IS NOT NULL AND antenna_id IS NOT NULL)
    WINDOW path AS (PARTITION BY id ORDER BY timestamp, antenna_id)
    QUALIFY from_antenna <> to_antenna AND gap <= 600)"""


def sessions_sql(messages: str) -> str:
    """Build a subquery that adds a per-user `session` number to each message."""
    return f"""(
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY id ORDER BY timestamp) AS session
    FROM (SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY id ORDER BY timestamp) AS pause FROM {messages}))"""


ARCHIVE_AND_TOPIC_SQL = explode_by_metric_sql(
    f"""(
    SELECT timestamp, app, id, antenna_id, bytes, false AS in_topic FROM {METERED_ARCHIVE_SQL}
    UNION ALL SELECT timestamp, app, id, antenna_id, bytes, true FROM {METERED_TOPIC_SQL})"""
)
