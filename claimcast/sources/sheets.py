"""Read manually maintained CSV sheets without failing the job on malformed lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    count_if,
    from_csv,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    when,
)

from claimcast.sources.csv_files import list_data_files, literal_path
from claimcast.sources.formats import read_options
from claimcast.sources.warehouse import conform_to_schema, csv_schema

# Match a record of well-formed, possibly multiline fields, or fall back to a single line.
_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",\r\n]*+)'
_RECORD_PATTERN = (
    rf"(?=[^\r\n])(?:{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+(?![^\r\n])|[^\r\n]+)"
)


def read_sheet(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read input ``name`` from CSV with a header. Missing and unparseable fields become null.

    An unmatched quote corrupts only its own line. To distinguish it from the start of a multiline
    value, each file is read whole by a single task, which is acceptable for hand-edited sheets.
    """

    def read_file(file: str) -> DataFrame:
        text = regexp_replace("value", "\\A\N{BYTE ORDER MARK}", "")
        records = spark.read.text(file, wholetext=True).select(
            posexplode(regexp_extract_all(text, lit(_RECORD_PATTERN), 0)).alias(
                "number", "record"
            )
        )
        fields = from_csv(
            "record", csv_schema(spark, name, file).toDDL(), read_options("csv")
        )
        parsed_df = records.filter("number > 0").select(fields.alias("row"))
        return conform_to_schema(parsed_df.select("row.*"), name)

    files = map(literal_path, list_data_files(spark, path))
    return reduce(DataFrame.unionByName, map(read_file, files))


def load_pattern(spark: SparkSession, path: str) -> DataFrame:
    """Read a manually selected pattern and add each row's validation status as ``verdict``.

    Rows with a missing value are 'incomplete'. If a lag has multiple complete rows, it is
    ambiguous and all of them are 'repeated_lag'. The remaining rows are 'accepted'.
    """
    pattern_df = read_sheet(spark, "selected_pattern", path)
    is_complete = array_size(array_compact(array(*pattern_df.columns))) == len(
        pattern_df.columns
    )
    complete_count = count_if(is_complete).over(Window.partitionBy("lag_month"))
    status = (
        when(~is_complete, "incomplete")
        .when(complete_count > 1, "repeated_lag")
        .otherwise("accepted")
    )
    return pattern_df.withColumn("verdict", status)
