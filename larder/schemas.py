"""Fixed schemas of the recipe data model."""

from pyspark.sql import types as T

# The recipe record every topic message is parsed into.
RECIPE_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("ingredients", T.ArrayType(T.StringType())),
    T.StructField("instructions", T.StringType()),
])

# Another layout of the same messages: facts for serving a recipe.
SERVING_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("readyInMinutes", T.IntegerType()),
    T.StructField("servings", T.IntegerType()),
    T.StructField("diets", T.ArrayType(T.StringType())),
    T.StructField("sourceUrl", T.StringType()),
])

# Recipes with the facts that a request can set limits to.
LIMITED_SCHEMA = T.StructType([*RECIPE_SCHEMA.fields, SERVING_SCHEMA["readyInMinutes"], SERVING_SCHEMA["diets"]])

RECIPE_FIELDS = [f.name for f in RECIPE_SCHEMA.fields]

# Text fields of the search index, in clause order.
TEXT_FIELDS = ["title", "ingredients", "instructions"]

# A topic: one row per message position.
TOPIC_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])


def docs_schema(records: T.StructType) -> T.StructType:
    """Stored documents of an index of such records."""
    return T.StructType([T.StructField("doc_key", T.StringType()), *records.fields, T.StructField("batch_id", T.StringType())])


DOCS_SCHEMA = docs_schema(RECIPE_SCHEMA)

# Postings of the search index: one row per document, field and term.
POSTINGS_SCHEMA = T.StructType([
    T.StructField("doc_key", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("tf", T.IntegerType()),
    T.StructField("dl", T.IntegerType()),
    T.StructField("batch_id", T.StringType()),
])

# Chat messages as the bot receives them.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("chat_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("text", T.StringType()),
])

# Search requests assembled from dialogs.
REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("chat_id", T.LongType()),
    T.StructField("completed_at", T.TimestampType()),
    T.StructField("groceries", T.ArrayType(T.StringType())),
    T.StructField("meal_type", T.StringType()),
    T.StructField("prep_time", T.StringType()),
    T.StructField("diet", T.StringType()),
])
