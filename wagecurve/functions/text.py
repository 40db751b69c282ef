"""Column expressions for identifier quoting and text normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def normalize_text(text: Column) -> Column:
    """Apply Unicode NFKC normalization, convert to lowercase, and collapse and trim whitespace."""
    # Spark has no built-in Unicode normalization, so this step uses a pandas UDF.
    normalize_udf = F.pandas_udf(
        lambda texts: texts.str.normalize("NFKC").str.lower(), "string"
    )
    return F.trim(F.regexp_replace(normalize_udf(text), r"[ \t\r\n]+", " "))
