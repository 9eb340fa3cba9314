"""Read player biographies from multiline JSON documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    forall,
    from_json,
    inline,
    isnotnull,
    lit,
    when,
)

from gridlake.sources import schemas
from gridlake.sources.landing import Landing

BIO_DOCUMENTS_PATTERN = "Basic_Stats.json"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def parse_documents(documents_df: DataFrame, schema: schemas.Schema) -> DataFrame:
    """Parse JSON documents, each an object or an array of objects, into one row per object.

    ``from_json`` returns partial results for malformed documents and ignores trailing content.
    Wrapping each document in an object that ends with a sentinel key detects both cases.
    """
    record_type = f"struct<{schemas.to_ddl(schema)}>"
    wrapper_key = when(col("content").rlike(r"\A\s*\{"), "one").otherwise("many")
    wrapped_json = concat(
        lit('{"'), wrapper_key, lit('":'), "content", lit(',"closed":true}')
    )
    parsed = from_json(
        wrapped_json,
        f"one {record_type}, many array<{record_type}>, closed boolean, damage string",
        _STRICT_JSON_OPTIONS,
    )
    records = coalesce("many", array("one"))
    return (
        documents_df.select("file_path", inline(array(parsed)))
        .filter(col("closed") & col("damage").isNull() & forall(records, isnotnull))
        .select("file_path", inline(records))
    )


def read_bio_documents(
    landing: Landing, pattern: str = BIO_DOCUMENTS_PATTERN
) -> DataFrame:
    """Return one row per biography, with ``file_path``. Malformed documents produce no rows."""
    source_schema = {name.title(): sql_type for name, sql_type in schemas.BIOS.items()}
    return parse_documents(landing.documents(pattern), source_schema).toDF(
        "file_path", *schemas.BIOS
    )
