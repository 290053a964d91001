"""Write, read and strictly parse CSV sales exports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.money import MONEY_TYPE
from shelfcast.sources.folders import Folder
from shelfcast.sources.schemas import SALE

HEADER_PREFIX = "date,"

# Spark writes each export as a partition directory named <PARTS>=<MARK><URL-encoded file name>.
PARTS, MARK = "export", "-"
DELIVERY, RECORDS = "delivery", "_records/rows"

# Patterns that non-empty fields must match, by data type. Casting alone is too permissive.
TYPE_PATTERNS = {
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "bigint": r"-?[0-9]++",
    MONEY_TYPE: r"-?[0-9]{1,16}(?:\.[0-9]{1,2})?",
}
TEXT_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def deliver_exports(df: DataFrame, inbox: Folder) -> None:
    """Write rows whose ``record_id`` is not yet in the inbox to a new delivery directory."""
    inbox.create()
    delivered_paths = [
        (inbox / f"{delivery}/{RECORDS}").path for delivery in inbox.names()
    ]
    if delivered_paths:
        df = df.join(
            inbox.spark.read.parquet(*delivered_paths), "record_id", "left_anti"
        )
        if df.isEmpty():
            return
    staging_dir = inbox.beside("waiting")
    write_exports(df, staging_dir)
    df.select("record_id").write.parquet((staging_dir / RECORDS).path)
    staging_dir.move_to(inbox / f"{DELIVERY}={len(delivered_paths)}")


def write_exports(df: DataFrame, folder: Folder) -> None:
    """Write ``raw_text`` as one export per ``file_name``, splitting large ones into part files."""
    partition_col = F.concat(F.lit(MARK), F.url_encode("file_name")).alias(PARTS)
    # Readers strip a byte order mark from a file's first line, so prepend a newline to preserve it.
    text = F.regexp_replace("raw_text", "^\ufeff", "\n\ufeff")
    lines = df.select(partition_col, text).hint("rebalance", PARTS)
    lines.write.partitionBy(PARTS).mode("overwrite").text(folder.path)


def stream_exports(folder: Folder, line_sep: str = "\n") -> DataFrame:
    """Stream export lines arriving in a directory as ``file_name`` and ``raw_text`` rows."""
    reader = folder.spark.readStream.option("lineSep", line_sep)
    if any(name.startswith(f"{DELIVERY}=") for name in folder.names()):
        lines = reader.schema(f"value string, {DELIVERY} int, {PARTS} string").text(
            folder.path
        )
        name = F.url_decode(F.substr(PARTS, F.lit(len(MARK) + 1)))
    else:
        lines = reader.schema("value string").text(folder.path)
        name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return lines.select(name.alias("file_name"), F.col("value").alias("raw_text"))


def _field_pattern(kind: str) -> str:
    return (
        f'(?:{TYPE_PATTERNS[kind]}|"(?:{TYPE_PATTERNS[kind]})?"|)'
        if kind in TYPE_PATTERNS
        else TEXT_FIELD_PATTERN
    )


def _unquote(field: Column) -> Column:
    inner = F.replace(
        F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(F.when(field.startswith('"'), inner).otherwise(field), F.lit(""))


def parse_exports(lines: DataFrame) -> DataFrame:
    """Parse each line independently, skipping headers and empty lines.

    Lines matching the sale schema are flagged ``is_good`` and cast to typed columns. Empty fields
    become null and whitespace is preserved. Malformed lines keep ``raw_text`` and get null values.
    """
    text = F.col("raw_text")
    well_formed = text.rlike(rf"\A{','.join(map(_field_pattern, SALE.values()))}\z")
    raw_fields = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(f"({TEXT_FIELD_PATTERN}),")
    )
    records = lines.filter((text != "") & ~text.startswith(HEADER_PREFIX)).withColumn(
        "fields", F.when(well_formed, F.transform(raw_fields, _unquote))
    )

    is_valid, values = F.col("fields").isNotNull(), {}
    for index, (name, dtype) in enumerate(SALE.items()):
        field = F.col("fields")[index]
        values[name] = field.try_cast(dtype)
        is_valid &= field.isNull() | values[name].isNotNull()
    valid_flag = F.col("is_good")
    return records.withColumn("is_good", is_valid).select(
        "file_name",
        "is_good",
        *(F.when(valid_flag, value).alias(name) for name, value in values.items()),
        F.when(~valid_flag, text).alias("raw_text"),
    )
