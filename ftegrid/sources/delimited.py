"""';'-separated text files with a header line: reading, strict numeric bands, exact round trips.

Conventions of the writer, chosen so that a read gives back exactly what was
written:

* NULL is an empty, unquoted field; an empty string is written quoted (``""``)
  and read back as an empty string, not NULL;
* quotes inside values are doubled (RFC 4180), and values with the
  separator or quotes are quoted; leading and trailing blanks are kept;
* a value holds no line break unless both sides say ``multi_line``, so that
  large files can be cut at line ends and read in parallel;
* timestamps carry microseconds (``yyyy-MM-dd HH:mm:ss.SSSSSS``), doubles
  their shortest exact decimal form.

Every part file starts with the header, so a folder of parts reads back in parallel.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Stands for a quoted empty field while reading; a value equal to it refuses to be written.
_EMPTY_MARK = "\u0001"

_COMMON = {
    "sep": ";",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}


def write_delimited(df: DataFrame, path: str, sep: str = ";", mode: str = "errorifexists", multi_line: bool = False) -> None:
    """Write ``df`` as a folder of separated text files, each with a header line.

    A line break inside a value fails the job unless ``multi_line`` allows it.
    """
    guarded = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, StringType):
            c = F.when(
                c == F.lit(_EMPTY_MARK),
                F.raise_error(F.lit(f"value of {field.name} equals the reserved empty-field mark")),
            ).otherwise(c)
            if not multi_line:
                c = F.when(c.rlike("[\r\n]"), F.raise_error(F.lit(f"line break in a value of {field.name}"))).otherwise(c)
        guarded.append(c.alias(field.name))
    writer = df.select(*guarded).write.mode(mode).options(**{**_COMMON, "sep": sep, "emptyValue": '""'})
    writer.csv(path)


def _restore_empty(df: DataFrame) -> DataFrame:
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, StringType):
            c = F.when(c == F.lit(_EMPTY_MARK), F.lit("")).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_delimited(
    spark: SparkSession, path: str, schema: StructType | str | None = None, sep: str = ";", multi_line: bool = False
) -> DataFrame:
    """Read separated text with a header line.

    With ``schema`` the header must name the schema's columns (checked, not
    bound by position).  Without it, each column's type follows from its values
    (``inferred_types``), which takes one more pass over the files.  Files whose
    values hold line breaks need ``multi_line`` and are read in one task each.
    """
    reader = spark.read.options(**{**_COMMON, "sep": sep, "multiLine": str(multi_line).lower(), "emptyValue": _EMPTY_MARK})
    if schema is not None:
        return _restore_empty(reader.schema(schema).option("enforceSchema", "false").csv(path))
    text = _restore_empty(reader.csv(path))
    types = inferred_types(text)
    return text.select(*[F.col(f"`{c}`").cast(types[c]).alias(c) for c in text.columns])


_WHOLE, _TIME, _TEXT = 1, 2, 4


def inferred_types(text: DataFrame) -> dict[str, str]:
    """The narrowest type that holds all non-empty values of each text column without changing any.

    * whole numbers of up to 64 bits: BIGINT.  ``007`` or ``+7`` are text, as
      they would not read back the same;
    * ``yyyy-MM-dd HH:mm:ss.SSSSSS``: a zone-less timestamp;
    * anything else, mixtures and columns without a value: STRING.

    Each value is one of these kinds, and a column has all kinds of its values.
    """

    def kinds(c: str) -> Column:
        value = F.col(f"`{c}`")
        whole = value.rlike(r"^(0|-?[1-9][0-9]*)$") & value.try_cast("bigint").isNotNull()
        time = value.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{6}$") & value.try_cast("timestamp_ntz").isNotNull()
        kind = F.when(whole, _WHOLE).when(time, _TIME).when(value != "", _TEXT)
        return F.bit_or(kind).alias(c)

    found = text.agg(*[kinds(c) for c in text.columns]).first()
    return {c: {_WHOLE: "bigint", _TIME: "timestamp_ntz"}.get(kind, "string") for c, kind in zip(text.columns, found, strict=True)}


# Header names of the hours-to-FTE band file, mapped to our column names.
BAND_HEADERS = {"MinDailyHour": "min_hours", "MaxDailyHour": "max_hours", "Correspondance ETP": "fte"}

# A number written with an optional sign, digits and an optional decimal point (and exponent).
_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def _header_key(name: str) -> str:
    return re.sub(r"\s+", "", name).lower()


def read_band_file(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Typed bands (min_hours, max_hours, fte as doubles) from the band file.

    Columns are found by header name, ignoring blanks around or inside it and
    case.  Values are read as text and must be numbers written with a decimal
    point: '0,5' or words fail the job.  An empty field is NULL; a file with
    only a header gives no rows.
    """
    raw = spark.read.options(
        sep=sep, header="true", inferSchema="false", ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false", multiLine="true",
    ).csv(path)
    by_key = {_header_key(c): c for c in raw.columns}
    cols = []
    for header, name in BAND_HEADERS.items():
        source = by_key.get(_header_key(header))
        if source is None:
            raise ValueError(f"band file has no column {header!r}; found {raw.columns}")
        text = F.col(f"`{source}`")
        blank = text.isNull() | (F.trim(text) == "")
        value = (
            F.when(blank, F.lit(None).cast("double"))
            .when(text.rlike(_NUMBER), F.trim(text).cast("double"))
            .otherwise(F.raise_error(F.concat(F.lit(f"non-numeric {header}: "), text)).cast("double"))
        )
        cols.append(value.alias(name))
    return raw.select(*cols)
