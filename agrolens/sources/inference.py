"""CSV reading with inferred column types, computed by one aggregate over the text values.

The file is read as text, placeholder tokens become NULL, and a single aggregate counts, per column,
how many values parse as an integer, a number or a date. Each column then takes the narrowest type that
every value fits; only that one row of counts reaches the Spark driver. Integers that a double would round
are never read as one: a column that holds them beside other numbers or integers too large for bigint stays text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolens.constants import NULL_TOKENS
from agrolens.functions.numeric import INTEGER_SHAPE, parse_number
from agrolens.sources.files import read_typed_csv

# Up to this size every integer has a double of its own.
EXACT_IN_DOUBLE = 1 << 53


def _null_tokens(c: str, tokens) -> F.Column:
    col = F.col(c)
    return F.when(col.isin(*tokens), F.lit(None).cast("string")).otherwise(col)


def _rounded_by_double(v: F.Column) -> F.Column:
    exact = parse_number(v, "bigint").between(-EXACT_IN_DOUBLE, EXACT_IN_DOUBLE)
    return v.rlike(INTEGER_SHAPE) & ~F.coalesce(exact, F.lit(False))


def infer_types(df: DataFrame, date_cols=(), date_format: str = "yyyy-MM-dd") -> dict:
    """Column -> Spark type name, from one pass over the text values.

    Only the named ``date_cols`` are tried as dates: date parsing is costly on values that do not parse.
    """
    checks = []
    for c in df.columns:
        v = F.col(c)
        checks += [
            F.count(v).alias(f"{c}__n"),
            F.count(parse_number(v, "bigint")).alias(f"{c}__long"),
            F.count(parse_number(v, "double")).alias(f"{c}__double"),
            F.count_if(_rounded_by_double(v)).alias(f"{c}__rounded"),
        ]
        if c in date_cols:
            checks.append(F.count(F.try_to_date(v, date_format)).alias(f"{c}__date"))
    counts = df.agg(*checks).first().asDict()
    types = {}
    for c in df.columns:
        n = counts[f"{c}__n"]
        if c in date_cols and counts[f"{c}__date"] == n:
            types[c] = "date"
        elif n and counts[f"{c}__long"] == n:
            types[c] = "bigint"
        elif n and counts[f"{c}__double"] == n and not counts[f"{c}__rounded"]:
            types[c] = "double"
        else:
            types[c] = "string"
    return types


def read_inferred_csv(
    spark: SparkSession, path: str, date_cols=(), null_tokens=NULL_TOKENS, date_format: str = "yyyy-MM-dd", line_breaks: bool = True
) -> DataFrame:
    """Read a headered CSV with inferred types, named date columns and placeholder tokens read as missing.

    ``line_breaks`` is as in ``read_typed_csv``: False lets large files be split.
    """
    text = read_typed_csv(spark, path, line_breaks=line_breaks)
    cleaned = text.select(*[_null_tokens(c, null_tokens).alias(c) for c in text.columns])
    types = infer_types(cleaned, date_cols, date_format)
    out = []
    for c, t in types.items():
        if t == "date":
            out.append(F.try_to_date(F.col(c), date_format).alias(c))
        elif t == "string":
            out.append(F.col(c))
        else:
            out.append(parse_number(F.col(c), t).alias(c))
    return cleaned.select(*out)
