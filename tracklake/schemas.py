"""Column layouts of the catalog data in its three shapes.

* raw: what a header-keyed CSV read of the upstream files yields, every value text;
* clean: raw tracks after cleaning (``id_artists`` an array, ``danceability`` a band,
  three integer release-date parts appended);
* typed: the key-checked catalog tables, where every column has its SQL type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 20 columns of the upstream tracks CSV, in file order.
TRACK_RAW_COLUMNS = [
    "id", "name", "popularity", "duration_ms", "explicit", "artists", "id_artists",
    "release_date", "danceability", "energy", "key", "loudness", "mode", "speechiness",
    "acousticness", "instrumentalness", "liveness", "valence", "tempo", "time_signature",
]

# The 5 columns of the upstream artists CSV, in file order.
ARTIST_RAW_COLUMNS = ["id", "followers", "genres", "name", "popularity"]

# Release-date parts the cleaning appends to every track.
DATE_PART_COLUMNS = ["release_year", "release_month", "release_day"]

# The 23 columns of the catalog tracks table.
TRACK_COLUMNS = TRACK_RAW_COLUMNS + DATE_PART_COLUMNS

# Columns every delivered raw row carries besides its CSV columns.
DELIVERY_COLUMNS = ["source_file", "received_at"]

# SQL type of each catalog column. ``varchar(n)`` columns are text whose length the load checks.
TRACK_SQL_TYPES = {
    "id": "string", "name": "string", "popularity": "int", "duration_ms": "int",
    "explicit": "boolean", "artists": "string", "id_artists": "string",
    "release_date": "varchar(10)", "danceability": "varchar(25)", "energy": "double",
    "key": "int", "loudness": "double", "mode": "int", "speechiness": "double",
    "acousticness": "double", "instrumentalness": "double", "liveness": "double",
    "valence": "double", "tempo": "double", "time_signature": "int",
    "release_year": "int", "release_month": "int", "release_day": "int",
}

ARTIST_SQL_TYPES = {
    "id": "string", "followers": "double", "genres": "string", "name": "string",
    "popularity": "int",
}

_SPARK_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType(),
    "boolean": T.BooleanType(), "bigint": T.LongType(), "timestamp": T.TimestampType(),
}


def spark_type(sql_type: str) -> T.DataType:
    """Spark type that stores a catalog SQL type; ``varchar(n)`` is kept as a string."""
    if sql_type.startswith("varchar"):
        return T.StringType()
    return _SPARK_TYPES[sql_type]


def text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def typed_schema(types: dict[str, str]) -> T.StructType:
    return T.StructType([T.StructField(c, spark_type(t)) for c, t in types.items()])


TRACK_RAW_SCHEMA = text_schema(TRACK_RAW_COLUMNS)
ARTIST_RAW_SCHEMA = text_schema(ARTIST_RAW_COLUMNS)
TRACK_TYPED_SCHEMA = typed_schema(TRACK_SQL_TYPES)
ARTIST_TYPED_SCHEMA = typed_schema(ARTIST_SQL_TYPES)
