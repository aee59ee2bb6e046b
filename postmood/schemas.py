"""Table schemas used across the pipeline.

Every field is nullable. The flat formats are all-text because that is how a
capture run lands posts; the archive keeps its native types and the nested
author struct.
"""

from pyspark.sql import types as T

USER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("location", T.StringType()),
    ]
)

# Archived posts, one row per capture of a post.
POST_ARCHIVE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("captured_at", T.TimestampNTZType()),
        T.StructField("text", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("user", USER),
    ]
)

RAW_POST_COLUMNS = [
    "id",
    "created_at",
    "tweet",
    "source",
    "user_id",
    "user_name",
    "user_screen_name",
    "user_location",
]

# Posts as a capture run lands them: flattened, every field text.
RAW_POST = T.StructType([T.StructField(c, T.StringType()) for c in RAW_POST_COLUMNS])

CLEAN_POST_COLUMNS = RAW_POST_COLUMNS + ["cleaned_tweets"]
CLEAN_POST = T.StructType([T.StructField(c, T.StringType()) for c in CLEAN_POST_COLUMNS])

RAW_TRAINING = T.StructType(
    [
        T.StructField("sentiment", T.IntegerType()),
        T.StructField("id", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("tweet", T.StringType()),
    ]
)
RAW_TRAINING_COLUMNS = [f.name for f in RAW_TRAINING.fields]

CLEAN_TRAINING = T.StructType(
    RAW_TRAINING.fields
    + [
        T.StructField("cleaned_tweets", T.StringType()),
        T.StructField("cleaned_sentiment", T.IntegerType()),
    ]
)

PREDICTION_COLUMNS = [
    "id",
    "created_at",
    "user_id",
    "user_name",
    "user_screen_name",
    "user_location",
    "cleaned_tweets",
    "tweet",
    "prediction",
    "predicted_sentiment",
]

SEARCH_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("since", T.DateType()),
        T.StructField("until", T.DateType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("radius_km", T.DoubleType()),
        T.StructField("lang", T.StringType()),
        T.StructField("page_size", T.IntegerType()),
        T.StructField("pages", T.IntegerType()),
    ]
)
