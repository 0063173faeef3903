"""Input schemas and the column layout of every output table.

Reading JSON with an explicit schema avoids a full inference pass over the
input and keeps types stable: ``userId`` must stay text, because a logged-out
visitor has an empty user id.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One song record, as found in the catalog's JSON files.
SONG_FIELDS = [
    ("num_songs", T.LongType()),
    ("artist_id", T.StringType()),
    ("artist_latitude", T.DoubleType()),
    ("artist_longitude", T.DoubleType()),
    ("artist_location", T.StringType()),
    ("artist_name", T.StringType()),
    ("song_id", T.StringType()),
    ("title", T.StringType()),
    ("duration", T.DoubleType()),
    ("year", T.LongType()),
]
SONG_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SONG_FIELDS])

# One app event, as found in the daily JSON log files (18 fields).
EVENT_FIELDS = [
    ("artist", T.StringType()),
    ("auth", T.StringType()),
    ("firstName", T.StringType()),
    ("gender", T.StringType()),
    ("itemInSession", T.LongType()),
    ("lastName", T.StringType()),
    ("length", T.DoubleType()),
    ("level", T.StringType()),
    ("location", T.StringType()),
    ("method", T.StringType()),
    ("page", T.StringType()),
    ("registration", T.DoubleType()),
    ("sessionId", T.LongType()),
    ("song", T.StringType()),
    ("status", T.LongType()),
    ("ts", T.LongType()),
    ("userAgent", T.StringType()),
    ("userId", T.StringType()),
]
EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EVENT_FIELDS])

# Delivery metadata carried next to each event: the file it came in, its line
# and the time the file landed.  Together they define arrival order.
DELIVERY_FIELDS = [
    ("src_file", T.StringType()),
    ("line_no", T.LongType()),
    ("landed_at", T.TimestampType()),
]
DELIVERED_EVENT_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in DELIVERY_FIELDS[:2] + EVENT_FIELDS + DELIVERY_FIELDS[2:]]
)
DELIVERED_SONG_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in SONG_FIELDS + DELIVERY_FIELDS[:2]]
)

# The event CSV export: 17 text fields in file order.
CSV_EVENT_FIELDS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length",
    "level", "location", "method", "page", "registration", "sessionId", "song",
    "status", "ts", "userId",
]
CSV_EVENT_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in CSV_EVENT_FIELDS])

# Positions of the extract's 11 fields inside a CSV event row, and their names.
EXTRACT_POSITIONS = [0, 2, 3, 4, 5, 6, 7, 8, 12, 13, 16]
EXTRACT_COLUMNS = [
    "artist", "firstName", "gender", "itemInSession", "lastName", "length",
    "level", "location", "sessionId", "song", "userId",
]
EXTRACT_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in EXTRACT_COLUMNS])

# Typed staging tables of the warehouse load.
STAGING_EVENTS_SCHEMA = T.StructType([
    T.StructField("artist", T.StringType()),
    T.StructField("auth", T.StringType()),
    T.StructField("firstname", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("iteminsession", T.IntegerType()),
    T.StructField("lastname", T.StringType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("level", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("registration", T.StringType()),
    T.StructField("sessionid", T.IntegerType()),
    T.StructField("song", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("useragent", T.StringType()),
    T.StructField("userid", T.IntegerType()),
])
STAGING_SONGS_SCHEMA = T.StructType([
    T.StructField("num_songs", T.IntegerType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_latitude", T.DoubleType()),
    T.StructField("artist_longitude", T.DoubleType()),
    T.StructField("artist_location", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
])

# Star tables shared by the warehouse and keyed profiles.
SONGPLAYS_SCHEMA = T.StructType([
    T.StructField("songplay_id", T.LongType(), False),
    T.StructField("start_time", T.TimestampType(), False),
    T.StructField("user_id", T.IntegerType()),
    T.StructField("level", T.StringType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("session_id", T.IntegerType()),
    T.StructField("location", T.StringType()),
    T.StructField("user_agent", T.StringType()),
])
# Stored keyed facts also name the file and line that they came from.
TRACED_SONGPLAYS_SCHEMA = T.StructType(DELIVERED_SONG_SCHEMA.fields[-2:] + SONGPLAYS_SCHEMA.fields)
USERS_SCHEMA = T.StructType([
    T.StructField("user_id", T.IntegerType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("level", T.StringType()),
])
SONGS_SCHEMA = T.StructType([
    T.StructField("song_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("duration", T.DoubleType()),
])
ARTISTS_SCHEMA = T.StructType([
    T.StructField("artist_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])
TIME_WAREHOUSE_SCHEMA = T.StructType([
    T.StructField("start_time", T.TimestampType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("weekday", T.IntegerType()),
])
TIME_KEYED_SCHEMA = T.StructType(
    TIME_WAREHOUSE_SCHEMA.fields[:-1] + [T.StructField("weekday", T.StringType())]
)

# Required (NOT NULL) columns and primary keys of the star tables.
REQUIRED_COLUMNS = {
    "songplays": ["start_time", "user_id", "level"],
    "songs": ["song_id", "title", "duration"],
    "artists": ["artist_id", "name"],
    "users": ["user_id"],
    "time": ["start_time"],
}
PRIMARY_KEYS = {
    "songplays": ["songplay_id"],
    "songs": ["song_id"],
    "artists": ["artist_id"],
    "users": ["user_id"],
    "time": ["start_time"],
}
# songplays column -> (dimension table, dimension key)
FOREIGN_KEYS = {
    "song_id": ("songs", "song_id"),
    "artist_id": ("artists", "artist_id"),
    "user_id": ("users", "user_id"),
    "start_time": ("time", "start_time"),
}
