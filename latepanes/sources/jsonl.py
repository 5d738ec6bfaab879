"""JSON-lines payment files: parse each line with declared field rules.

A line is blank when empty or only white space; blank lines give nothing.
Any other line must be exactly one JSON object, else it is malformed.
``event_id``, ``merchant_id``, ``event_time``, ``arrival_time`` and
``status`` must each be a JSON string, null or absent; ``amount`` may be a
JSON integer, a number with a fraction (truncated toward zero), a string of
an optional '-' and digits, null or absent.  Anything else makes the line
malformed.  Other fields are ignored and times stay text.

Parsing uses Spark's VARIANT functions, which keep the JSON type of every
value (a quoted "12" and a bare 12 differ), all inside the JVM.  The JSON
parser stops after the first value and ignores what follows, so each line is
parsed inside an array followed by a sentinel (the line's own SHA-256): the
sentinel is found as the second element only when the line is exactly one
JSON value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latepanes.schema import LINE_PAYMENT

STRING_FIELDS = ("event_id", "merchant_id", "event_time", "arrival_time", "status")
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

BLANK = "blank"
MALFORMED = "malformed"
PARSED = "parsed"

BAD_JSON = "not_one_json_object"
BAD_FIELD = "field_not_text"
BAD_AMOUNT = "bad_amount"


def _vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def _field(obj: Column, name: str) -> Column:
    return F.try_variant_get(obj, f"$.{name}", "variant")


def _string_ok(obj: Column, name: str) -> Column:
    v = _field(obj, name)
    return F.coalesce(v.isNull() | _vtype(v).isin("STRING", "VOID"), F.lit(False))


def _amount(obj: Column) -> tuple[Column, Column]:
    """(amount as bigint or null, whether the amount is acceptable)."""
    v = _field(obj, "amount")
    t = _vtype(v)
    as_long = F.try_variant_get(v, "$", "bigint")
    text = F.try_variant_get(v, "$", "string")
    numeric = t.isin(*INTEGER_TYPES) | t.startswith("DECIMAL") | (t == "DOUBLE") | (t == "FLOAT")
    digit_text = (t == "STRING") & text.rlike(r"^-?[0-9]+\z")
    missing = v.isNull() | (t == "VOID")
    value = F.when(numeric | digit_text, as_long)
    ok = F.coalesce(missing | ((numeric | digit_text) & as_long.isNotNull()), F.lit(False))
    return value, ok


def parse_lines(lines: DataFrame, repeated: bool = True) -> DataFrame:
    """Every distinct (file_name, line_no) line with ``outcome`` (blank,
    malformed or parsed), ``problem`` for malformed lines and the parsed
    fields for parsed ones.  Lines that are known not to be ``repeated`` need
    no shuffle."""
    one = lines.dropDuplicates(["file_name", "line_no"]) if repeated else lines
    line = F.col("line")
    sentinel = F.sha2(line, 256)
    wrapped = F.try_parse_json(F.concat(F.lit("["), line, F.lit(',"'), sentinel, F.lit('"]')))
    obj = F.try_variant_get(F.col("_v"), "$[0]", "variant")
    one_value = F.coalesce(
        F.col("_v").isNotNull()
        & (F.try_variant_get(F.col("_v"), "$[1]", "string") == sentinel)
        & F.try_variant_get(F.col("_v"), "$[2]", "variant").isNull(),
        F.lit(False),
    )
    is_object = F.coalesce(_vtype(obj).startswith("OBJECT"), F.lit(False))
    strings_ok = F.lit(True)
    for name in STRING_FIELDS:
        strings_ok = strings_ok & _string_ok(obj, name)
    amount, amount_ok = _amount(obj)
    blank = line.rlike(r"(?U)^\s*\z")
    problem = (
        F.when(blank, F.lit(None).cast("string"))
        .when(~(one_value & is_object), F.lit(BAD_JSON))
        .when(~strings_ok, F.lit(BAD_FIELD))
        .when(~amount_ok, F.lit(BAD_AMOUNT))
    )
    # The parsed value comes out of a one-row generator so that filters on
    # the outcome stay above it: each line is parsed once, not once per use.
    staged = one.select("*", F.inline(F.array(F.struct(wrapped.alias("_v")))))
    fields = {name: F.try_variant_get(obj, f"$.{name}", "string") for name in STRING_FIELDS}
    return staged.select(
        "file_name",
        "line_no",
        "line",
        F.when(blank, F.lit(BLANK)).when(problem.isNotNull(), F.lit(MALFORMED)).otherwise(F.lit(PARSED)).alias(
            "outcome"
        ),
        problem.alias("problem"),
        *[c.alias(n) for n, c in fields.items()],
        amount.alias("amount"),
    )


def parsed_payments(lines: DataFrame) -> DataFrame:
    """The typed payments table: one row per well-formed non-blank line."""
    return parse_lines(lines).where(F.col("outcome") == PARSED).select(*LINE_PAYMENT.fieldNames())


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Quarantine: malformed lines with file, line number, text and problem."""
    return parse_lines(lines).where(F.col("outcome") == MALFORMED).select("file_name", "line_no", "line", "problem")


#: Where each line of a landed file was read: its file, and the block of the file.
PLACE = ["_metadata.file_path", "_metadata.file_block_start", "value"]


def numbered_lines(read: DataFrame, folder: str) -> DataFrame:
    """(file_name, line_no, line) of the PLACE columns of text files in ``folder``;
    names are relative to it.

    A large file is read in blocks by many tasks.  Lines are counted per block, and
    the sum of the blocks before it gives each block its first number.  ``read``
    must give the same partitions whenever it is read.
    """
    # Spark gives paths as URIs, in which spaces and other characters are escaped.
    path = F.url_decode(F.replace(F.col("file_path"), F.lit("+"), F.lit("%2B")))
    root = folder.split("://")[-1].removeprefix("file:").rstrip("/") + "/"
    lines = read.withColumn("row", F.monotonically_increasing_id())
    block = ["file_path", "file_block_start"]
    earlier = Window.partitionBy("file_path").orderBy("file_block_start").rowsBetween(Window.unboundedPreceding, -1)
    starts = lines.groupBy(*block).agg(F.min("row").alias("first"), F.count("*").alias("lines"))
    starts = starts.withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0))).drop("lines")
    # One row for each block, that is for 128 MB of text or a file.
    return lines.join(F.broadcast(starts), block).select(
        F.substring_index(path, root, -1).alias("file_name"),
        (F.col("before") + F.col("row") - F.col("first") + 1).alias("line_no"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of the JSON-lines files in a folder and its subfolders."""
    return numbered_lines(spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).select(*PLACE), folder)
