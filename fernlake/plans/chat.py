"""Chat jobs over the landed ``chat_messages``, ``chat_marks`` and profile fetches.

Each job takes a session and the folder holding the landed tables.  Jobs
that maintain a store (marks, messages, profiles, raw archive) write it
under a fresh folder of the shared checkpoint folder and return what they
wrote, read back from the written files.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fernlake.functions.ids import ID_TYPE
from fernlake.operators import chat, influence
from fernlake.operators.quality import json_size
from fernlake.operators.ranking import sorted_rank
from fernlake.session import new_work_dir
from fernlake.sinks.store import (insert_ignore, read_store, read_table_rows, replace_partitions,
                                  write_lines)
from fernlake.sources.files import channel_folder, folder_channel, read_raw_message_archive
from fernlake.sources.tables import read_table

PROFILE_MAX_BYTES = 100_000


def messages_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chat_messages")


def marks_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chat_marks")


def flat_messages(spark: SparkSession, root: str) -> DataFrame:
    return chat.flatten_messages(messages_table(spark, root))


# ------------------------------------------------------------------ messages and marks

def flatten_messages(spark: SparkSession, root: str) -> DataFrame:
    """The flat message table, one row per message id."""
    return flat_messages(spark, root)


def after_high_water(spark: SparkSession, root: str) -> DataFrame:
    """Message ids above their channel's stored mark."""
    return chat.after_high_water(messages_table(spark, root), marks_table(spark, root))


def save_marks(spark: SparkSession, store: str, advanced: DataFrame, marks: DataFrame) -> None:
    """Write the mark table after a load: new marks, last batch size, other fields kept."""
    names = (marks.select("channel_id", "channel_name", "scan_cursor", "last_collected_at"))
    rows = advanced.join(names, "channel_id", "left").select(
        "channel_id", "channel_name",
        F.col("new_mark").cast("string").alias("last_message_id"),
        "scan_cursor", "last_collected_at", "total_collected")
    rows.write.mode("overwrite").parquet(f"{store}/marks")


def advance_high_water(spark: SparkSession, root: str) -> DataFrame:
    """New mark and counts per channel after loading every landed message; marks rewritten."""
    store = new_work_dir(spark, "chat-marks")
    marks = marks_table(spark, root)
    chat.advance_high_water(messages_table(spark, root), marks).write.mode("overwrite").parquet(
        f"{store}/mark_advance")
    advanced = spark.read.parquet(f"{store}/mark_advance")
    save_marks(spark, store, advanced, marks)
    return advanced


def check_chat_batch(spark: SparkSession, root: str) -> DataFrame:
    """Verdict per collection batch."""
    return chat.check_chat_batch(messages_table(spark, root), marks_table(spark, root))


def chat_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Messages, unique authors and reaction kinds per UTC day and channel."""
    return chat.chat_daily_stats(flat_messages(spark, root))


def channel_status(spark: SparkSession, root: str) -> DataFrame:
    """Message count, latest message and collection flag per marked channel."""
    return chat.channel_status(flat_messages(spark, root), marks_table(spark, root))


def stalest_channels(spark: SparkSession, root: str) -> DataFrame:
    """The twenty channels collected longest ago."""
    return chat.stalest_channels(marks_table(spark, root), 20)


def filter_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages of channel ``general`` between 2025-06-10 and 2025-06-12 (text bounds)."""
    hits = chat.filter_messages(flat_messages(spark, root), channel_name="general",
                                start="2025-06-10", end="2025-06-12")
    ranked = sorted_rank(hits, chat.newest_first())
    return ranked.select("rank", "id", "created_at", "author_id")


def paginate_messages(spark: SparkSession, root: str) -> DataFrame:
    """Page 3 (20 per page) of messages, newest first, with total and page count."""
    page = chat.paginate(flat_messages(spark, root), chat.newest_first(), page=3, size=20)
    return page.select("rank", "id", "total", "pages")


def chat_influence(spark: SparkSession, root: str) -> DataFrame:
    """Every author's influence: the PageRank over who mentions and answers whom."""
    store = new_work_dir(spark, "chat-influence")
    written = count(1)

    def save(df: DataFrame) -> DataFrame:
        path = f"{store}/{next(written)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    messages = messages_table(spark, root)
    return influence.influence(influence.people_of(messages), save(influence.person_links(messages)), save)


# ------------------------------------------------------------------ profiles

def fetches_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chat_profile_fetches")


def flatten_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profile rows and not-found markers from the raw responses."""
    return chat.flatten_profiles(fetches_table(spark, root))


def upsert_profiles_into(spark: SparkSession, store: str, offered: DataFrame,
                         max_bytes: int | None = None) -> DataFrame:
    """Upsert offered profile rows into ``store``/profiles.

    With ``max_bytes``, larger rows are set aside in ``profiles_skipped``.
    The new table is written beside the old one and then becomes current,
    so a failed write leaves the stored profiles untouched.
    """
    kept = offered
    if max_bytes is not None:
        sized = offered.withColumn("_size", json_size(offered))
        kept = sized.where(F.col("_size") <= max_bytes).drop("_size")
        sized.where(F.col("_size") > max_bytes).drop("_size").write.mode("append").parquet(
            f"{store}/profiles_skipped")
    current = read_store(spark, f"{store}/profiles_current")
    version = new_work_dir(spark, "v").rsplit("/", 1)[1]
    stored = None
    if current is not None:
        path = current.select("path").first()["path"]
        stored = spark.read.parquet(path)
    merged = chat.upsert_profiles(stored, kept)
    target = f"{store}/profiles/{version}"
    merged.write.mode("overwrite").parquet(target)
    spark.createDataFrame([(target,)], "path string").write.mode("overwrite").parquet(
        f"{store}/profiles_current")
    return spark.read.parquet(target)


def upsert_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One stored profile per user after applying every fetch to an empty store."""
    store = new_work_dir(spark, "chat-profiles")
    table = upsert_profiles_into(spark, store, chat.flatten_profiles(fetches_table(spark, root)))
    return table.select("user_id", "fetched_at", "marker", "versions")


def missing_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The 100 most recently active authors without a profile, with the whole backlog."""
    return chat.missing_profiles(flat_messages(spark, root),
                                 chat.flatten_profiles(fetches_table(spark, root)), 100)


def profile_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Upsert fetched profiles into an empty store; report each chat author's profile state."""
    store = new_work_dir(spark, "chat-profiles")
    table = upsert_profiles_into(spark, store, chat.flatten_profiles(fetches_table(spark, root)),
                                 PROFILE_MAX_BYTES)
    authors = (flat_messages(spark, root).where(F.col("author_id") != "")
               .select("author_id").distinct())
    prof = table.select(F.col("user_id").alias("author_id"), F.col("marker").alias("_marker"))
    return authors.join(prof, "author_id", "left").select(
        "author_id", F.col("_marker").isNotNull().alias("has_profile"),
        F.coalesce(F.col("_marker"), F.lit(False)).alias("marker"))


# ------------------------------------------------------------------ raw archive and load

def _raw_lines(raw: DataFrame) -> DataFrame:
    return raw.select(F.to_json(F.struct(*[F.col(c) for c in raw.columns])).alias("value"),
                      channel_folder(F.col("channel_name")).alias("channel_name"),
                      F.col("batch_date").cast("string").alias("batch_date"))


def archive_raw_messages_to(spark: SparkSession, raw: DataFrame, out: str,
                            load_id: str | None = None) -> DataFrame:
    """Write raw messages unchanged as gzip JSON lines per channel and collection date."""
    written = write_lines(spark, _raw_lines(raw), out, ["channel_name", "batch_date"], load_id)
    return written.select(folder_channel(F.col("channel_name")).alias("channel_name"),
                          F.col("batch_date").cast("date").alias("batch_date"), "lines")


def archive_raw_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every landed message, repeats included, archived per channel and date."""
    return archive_raw_messages_to(spark, messages_table(spark, root),
                                   new_work_dir(spark, "chat-raw"))


def restore_messages(spark: SparkSession, archive: str, store: str) -> DataFrame:
    """Rebuild the flat message table in ``store`` from archived raw files; return the table.

    Ids already stored are ignored, so restoring again changes nothing.
    """
    flat = chat.flatten_messages(read_raw_message_archive(spark, archive))
    insert_ignore(spark, f"{store}/messages", flat, ["id"], partition_by=("batch_date",),
                  batch_unique=True)
    stored = read_table_rows(spark, f"{store}/messages")
    return flat.limit(0) if stored is None else stored.select(*chat.FLAT_COLUMNS)


def restore_chat_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive every landed message, then rebuild the flat table from the files alone."""
    store = new_work_dir(spark, "chat-restore")
    archive_raw_messages_to(spark, messages_table(spark, root), f"{store}/raw")
    return restore_messages(spark, f"{store}/raw", store)


def _saved_marks(spark: SparkSession, store: str) -> tuple[int, DataFrame | None]:
    """The number of finished loads and the marks after the last of them."""
    history = read_store(spark, f"{store}/marks_by_load")
    if history is None:
        return 0, read_store(spark, f"{store}/marks")
    loads = history.agg(F.max("load_number")).first()[0]
    return loads, history.where(F.col("load_number") == loads).drop("load_number")


def load_chat_batches(spark: SparkSession, store: str, raw: DataFrame,
                      initial_marks: DataFrame) -> DataFrame:
    """Load collection batches (by ``batch_date``, in date order) into ``store``.

    Steps: marks come from the store when it has them, else from
    ``initial_marks``; each batch keeps messages above its channel's mark
    before the batch; the kept raw messages are archived per channel and
    date; their flat rows are appended ignoring ids already stored; every
    batch is checked; marks are saved last, which finishes the load.
    Returns per batch and channel the rows inserted and the mark after it.

    Loads are numbered.  A load that stopped before its marks were saved is
    repeated under its number: it replaces the raw lines it had archived and
    counts the messages it had appended.
    """
    loads, stored_marks = _saved_marks(spark, store)
    load_id = f"load-{loads + 1}"
    marks = stored_marks if stored_marks is not None else initial_marks
    bm = chat.batch_marks(raw, marks)
    bm.write.mode("overwrite").parquet(f"{store}/_run/batch_marks")
    bm = spark.read.parquet(f"{store}/_run/batch_marks")
    kept = (raw.join(bm.select("channel_id", "batch_date", "mark_before"),
                     ["channel_id", "batch_date"])
            .where(F.col("id").try_cast(ID_TYPE) > F.col("mark_before")).drop("mark_before"))
    archive_raw_messages_to(spark, kept, f"{store}/raw", load_id)
    appended = insert_ignore(spark, f"{store}/messages", chat.flatten_messages(kept), ["id"],
                             partition_by=("batch_date",), batch_unique=True, load_id=load_id)
    inserted = appended.groupBy("batch_date", "channel_id").agg(
        F.count(F.lit(1)).alias("inserted"))
    report = (bm.join(inserted, ["batch_date", "channel_id"], "left").select(
        "batch_date", "channel_id",
        F.coalesce(F.col("inserted"), F.lit(0)).cast("bigint").alias("inserted"),
        "mark_after"))
    report.write.mode("overwrite").parquet(f"{store}/_run/report")
    report = spark.read.parquet(f"{store}/_run/report")
    # Marks move only after the messages are stored.
    last = report.groupBy("channel_id").agg(F.max("mark_after").alias("max_id"))
    advanced = (chat.channel_marks(marks).select("channel_id", F.col("mark").alias("old_mark"))
                .join(last, "channel_id", "full")
                .select("channel_id",
                        F.greatest(F.coalesce("old_mark", F.lit(0).cast(ID_TYPE)),
                                   F.coalesce("max_id", F.lit(0).cast(ID_TYPE))).alias("new_mark")))
    added = appended.groupBy("channel_id").agg(F.count(F.lit(1)).alias("total_collected"))
    if stored_marks is not None:
        before = stored_marks.select("channel_id", "total_collected")
        added = added.unionByName(before).groupBy("channel_id").agg(
            F.sum("total_collected").alias("total_collected"))
    advanced = (advanced.join(added, "channel_id", "left")
                .withColumn("total_collected",
                            F.coalesce(F.col("total_collected"), F.lit(0)).cast("bigint")))
    names = raw.groupBy("channel_id").agg(F.max("channel_name").alias("_name"))
    base = marks.select("channel_id", "channel_name", "scan_cursor", "last_collected_at")
    new_marks = (advanced.join(base, "channel_id", "left").join(names, "channel_id", "left")
                 .select("channel_id", F.coalesce("channel_name", "_name").alias("channel_name"),
                         F.col("new_mark").cast("string").alias("last_message_id"),
                         "scan_cursor", "last_collected_at", "total_collected"))
    new_marks.write.mode("overwrite").parquet(f"{store}/_run/marks")
    saved = spark.read.parquet(f"{store}/_run/marks")
    checks = chat.check_chat_batch(raw, saved).withColumn("load_id", F.lit(load_id))
    replace_partitions(checks, f"{store}/batch_checks", ["load_id"])
    # One file with a row per channel: the load is finished once it is there.
    (saved.coalesce(1).withColumn("load_number", F.lit(loads + 1)).write.mode("append")
     .partitionBy("load_number").parquet(f"{store}/marks_by_load"))
    saved.write.mode("overwrite").parquet(f"{store}/marks")
    return report


def chat_daily_load(spark: SparkSession, root: str) -> DataFrame:
    """Load every landed batch into a fresh store; rows inserted and mark per batch and channel."""
    store = new_work_dir(spark, "chat-store")
    return load_chat_batches(spark, store, messages_table(spark, root), marks_table(spark, root))


# ------------------------------------------------------------------ reference SQL
# DuckDB statements over the landed tables (registered as views under their
# names) stating the expected result of the chat jobs; tests compare each
# job with its statement.

_DUCK_FLAT = """
WITH firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_date, "timestamp" NULLS LAST,
                                 edited_timestamp NULLS FIRST, content NULLS LAST) AS rn
    FROM chat_messages) WHERE rn = 1),
flat AS (
  SELECT id, channel_id, channel_name,
         coalesce(author.id, '') AS author_id, coalesce(author.username, '') AS author_username,
         coalesce(content, '') AS content, coalesce(type, 0) AS message_type,
         referenced_message.id AS referenced_message_id,
         coalesce(len(attachments), 0) AS attachment_count, coalesce(len(embeds), 0) AS embed_count,
         coalesce(len(reactions), 0) AS reaction_count, coalesce(len(mentions), 0) AS mention_count,
         CASE WHEN pinned THEN 1 ELSE 0 END AS pinned,
         coalesce(strftime(timezone('UTC', TRY_CAST("timestamp" AS TIMESTAMPTZ)),
                           '%Y-%m-%dT%H:%M:%SZ'), "timestamp") AS created_at,
         coalesce(strftime(timezone('UTC', TRY_CAST(edited_timestamp AS TIMESTAMPTZ)),
                           '%Y-%m-%dT%H:%M:%SZ'), edited_timestamp) AS edited_at,
         batch_date
  FROM firsts)
"""

_DUCK_MARKS = """
marks AS (
  SELECT channel_id, coalesce(TRY_CAST(last_message_id AS DECIMAL(20,0)), 0) AS mark
  FROM chat_marks)
"""

FLATTEN_MESSAGES_SQL = _DUCK_FLAT + "SELECT * FROM flat"

AFTER_HIGH_WATER_SQL = "WITH " + _DUCK_MARKS + """
SELECT id, min(m.channel_id) AS channel_id, max(coalesce(k.mark, 0)) AS mark
FROM chat_messages m LEFT JOIN marks k USING (channel_id)
WHERE CAST(id AS DECIMAL(20,0)) > coalesce(k.mark, 0)
GROUP BY id
"""

ADVANCE_HIGH_WATER_SQL = "WITH " + _DUCK_MARKS + """,
batch AS (SELECT DISTINCT channel_id, id, CAST(id AS DECIMAL(20,0)) AS num FROM chat_messages),
chans AS (SELECT channel_id FROM marks UNION SELECT channel_id FROM batch)
SELECT c.channel_id, coalesce(k.mark, 0) AS old_mark,
       greatest(coalesce(k.mark, 0), coalesce(max(b.num), 0)) AS new_mark,
       count(b.id) AS fetched,
       count(b.id) FILTER (WHERE b.num > coalesce(k.mark, 0)) AS new,
       count(b.id) FILTER (WHERE b.num > coalesce(k.mark, 0)) AS total_collected
FROM chans c LEFT JOIN marks k USING (channel_id) LEFT JOIN batch b USING (channel_id)
GROUP BY c.channel_id, k.mark
"""

CHECK_CHAT_BATCH_SQL = """
WITH bad AS (SELECT count(*) FILTER (WHERE last_message_id IS NULL OR last_message_id IN ('', '0'))
             AS bad_marks FROM chat_marks)
SELECT batch_date, count(*) AS messages, count(DISTINCT channel_id) AS channels, bad.bad_marks,
       count(*) > 0 AND bad.bad_marks = 0 AS passed
FROM chat_messages, bad GROUP BY batch_date, bad.bad_marks
"""

CHAT_DAILY_STATS_SQL = _DUCK_FLAT + """
SELECT CAST(timezone('UTC', TRY_CAST(created_at AS TIMESTAMPTZ)) AS DATE) AS day, channel_id,
       max(channel_name) AS channel_name, count(*) AS messages,
       count(DISTINCT nullif(author_id, '')) AS unique_authors, sum(reaction_count) AS reactions
FROM flat WHERE TRY_CAST(created_at AS TIMESTAMPTZ) IS NOT NULL
GROUP BY 1, 2
"""

CHANNEL_STATUS_SQL = _DUCK_FLAT + """
SELECT k.channel_id, k.channel_name, k.last_message_id, k.last_collected_at,
       count(f.id) AS messages, max(f.created_at) AS latest, k.scan_cursor IS NOT NULL AS is_collecting
FROM chat_marks k LEFT JOIN flat f USING (channel_id)
GROUP BY ALL
"""

STALEST_CHANNELS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY TRY_CAST(last_collected_at AS TIMESTAMPTZ) ASC NULLS FIRST,
                               channel_id) AS INTEGER) AS rank,
       channel_id, channel_name, last_collected_at
FROM chat_marks
ORDER BY rank LIMIT 20
"""

FILTER_MESSAGES_SQL = _DUCK_FLAT + """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, CAST(id AS DECIMAL(20,0)) DESC) AS INTEGER)
       AS rank, id, created_at, author_id
FROM flat
WHERE channel_name = 'general' AND created_at >= '2025-06-10' AND created_at <= '2025-06-12'
"""

PAGINATE_MESSAGES_SQL = _DUCK_FLAT + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY created_at DESC, CAST(id AS DECIMAL(20,0)) DESC) AS INTEGER)
         AS rank, id, count(*) OVER () AS total, CAST(ceil(count(*) OVER () / 20) AS BIGINT) AS pages
  FROM flat) WHERE rank BETWEEN 41 AND 60
"""

ARCHIVE_RAW_MESSAGES_SQL = """
SELECT channel_name, batch_date, count(*) AS lines FROM chat_messages GROUP BY ALL
"""

_DUCK_PROFILES = """
profiles AS (
  SELECT user_id, fetched_at, http_status = 404 AS marker
  FROM chat_profile_fetches WHERE http_status IN (200, 404))
"""

UPSERT_PROFILES_SQL = "WITH " + _DUCK_PROFILES + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY fetched_at DESC) AS rn,
                  max(fetched_at) OVER (PARTITION BY user_id) AS newest,
                  count(*) OVER (PARTITION BY user_id) AS versions FROM profiles)
SELECT user_id, fetched_at, bool_and(marker) AS marker, max(versions) AS versions FROM ranked
WHERE fetched_at = newest
GROUP BY user_id, fetched_at
HAVING count(DISTINCT marker) = 1
"""

PROFILE_BACKFILL_SQL = _DUCK_FLAT + "," + _DUCK_PROFILES + """,
newest AS (SELECT user_id, arg_max(marker, fetched_at) AS marker FROM profiles GROUP BY user_id)
SELECT a.author_id, n.user_id IS NOT NULL AS has_profile, coalesce(n.marker, false) AS marker
FROM (SELECT DISTINCT author_id FROM flat WHERE author_id <> '') a
LEFT JOIN newest n ON n.user_id = a.author_id
"""

MISSING_PROFILES_SQL = _DUCK_FLAT + "," + _DUCK_PROFILES + """,
authors AS (
  SELECT author_id, max(timezone('UTC', TRY_CAST(created_at AS TIMESTAMPTZ))) AS last_seen,
         count(*) AS messages
  FROM flat WHERE author_id <> '' GROUP BY author_id),
missing AS (SELECT * FROM authors WHERE author_id NOT IN (SELECT user_id FROM profiles))
SELECT CAST(row_number() OVER (ORDER BY last_seen DESC NULLS LAST,
                               CAST(author_id AS DECIMAL(20,0)) DESC) AS INTEGER) AS rank,
       author_id, last_seen, messages, (SELECT count(*) FROM missing) AS backlog
FROM missing ORDER BY rank LIMIT 100
"""

CHAT_DAILY_LOAD_SQL = "WITH " + _DUCK_MARKS + """,
per_batch AS (
  SELECT m.channel_id, m.batch_date, max(CAST(m.id AS DECIMAL(20,0))) AS batch_max,
         max(coalesce(k.mark, 0)) AS start_mark
  FROM chat_messages m LEFT JOIN marks k USING (channel_id) GROUP BY ALL),
run AS (
  SELECT *, greatest(start_mark, max(batch_max) OVER (PARTITION BY channel_id ORDER BY batch_date
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS mark_after
  FROM per_batch),
bounds AS (SELECT *, coalesce(lag(mark_after) OVER (PARTITION BY channel_id ORDER BY batch_date),
                              start_mark) AS mark_before FROM run),
kept AS (
  SELECT m.*, b.mark_after,
         row_number() OVER (PARTITION BY m.id ORDER BY m.batch_date, m."timestamp" NULLS LAST,
                            m.edited_timestamp NULLS FIRST, m.content NULLS LAST) AS nth
  FROM bounds b JOIN chat_messages m USING (channel_id, batch_date)
  WHERE CAST(m.id AS DECIMAL(20,0)) > b.mark_before)
SELECT b.batch_date, b.channel_id, count(k.id) AS inserted, b.mark_after
FROM bounds b LEFT JOIN kept k ON k.channel_id = b.channel_id AND k.batch_date = b.batch_date
                              AND k.nth = 1
GROUP BY b.batch_date, b.channel_id, b.mark_after
"""

FLATTEN_PROFILES_SQL = """
WITH f AS (SELECT * FROM chat_profile_fetches WHERE http_status IN (200, 404))
SELECT user_id, fetched_at,
  CASE WHEN http_status = 200 THEN json_extract_string(body, '$.user.username') END AS username,
  CASE WHEN http_status = 200 THEN json_extract_string(body, '$.user.global_name') END
    AS global_name,
  CASE WHEN http_status = 200 THEN json_extract_string(body, '$.user.avatar') END AS avatar,
  CASE WHEN http_status = 200 THEN json_extract_string(body, '$.user.banner') END AS banner,
  CASE WHEN http_status = 200
       THEN TRY_CAST(json_extract_string(body, '$.user.accent_color') AS BIGINT) END
    AS accent_color,
  CASE WHEN http_status = 200 THEN
    CASE WHEN coalesce(json_extract_string(body, '$.user_profile.bio'), '') <> ''
         THEN json_extract_string(body, '$.user_profile.bio')
         ELSE json_extract_string(body, '$.user.bio') END END AS bio,
  CASE WHEN http_status = 200 THEN json_extract_string(body, '$.user_profile.pronouns') END
    AS pronouns,
  CASE WHEN http_status = 200
       THEN CAST(coalesce(json_array_length(body, '$.mutual_guilds'), 0) AS BIGINT) END
    AS mutual_guild_count,
  CASE WHEN http_status = 200 THEN CAST(
    CASE WHEN json_type(body, '$.mutual_friends_count') IN ('UBIGINT', 'BIGINT')
         THEN json_extract_string(body, '$.mutual_friends_count')::BIGINT
         ELSE coalesce(json_array_length(body, '$.mutual_friends'), 0) END AS BIGINT) END
    AS mutual_friend_count,
  CASE WHEN http_status = 200
       THEN CAST(coalesce(json_array_length(body, '$.connected_accounts'), 0) AS BIGINT) END
    AS connected_account_count,
  http_status = 404 AS marker, 'users_profile_api' AS source,
  CASE WHEN http_status = 200 THEN body
       ELSE '{"status":404,"message":"no such profile"}' END AS raw_payload
FROM f
"""
