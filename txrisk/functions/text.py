"""String column expressions for formatting IDs and normalizing labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from txrisk.functions.numbers import as_column


def format_id(prefix: str, number: Column | str, width: int = 1) -> Column:
    """Return ``prefix`` followed by the number zero-padded to ``width``. Longer numbers are not truncated."""
    number = as_column(number)
    digits = number.cast("string")
    padded_id = F.concat(
        F.lit(prefix), F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), "0")
    )
    # Only negative numbers need the much slower format_string.
    return F.when(number < 0, F.format_string(f"{prefix}%0{width}d", number)).otherwise(
        padded_id
    )


def format_ids(
    tx_no: Column | str, user_no: Column | str, tx_width: int = 1
) -> list[Column]:
    """Build the ``tx_id`` (e.g. ``TX10042``) and ``user_id`` (e.g. ``u007``) columns."""
    return [
        format_id("TX", tx_no, tx_width).alias("tx_id"),
        format_id("u", user_no, 3).alias("user_id"),
    ]


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(as_column(text), F.lit(""))


def normalize_nfc(text: Column | str) -> Column:
    """Normalize to Unicode NFC so that decomposed and precomposed accented letters compare equal.

    Spark has no built-in function for this but bundles ICU. Only strings with a code point at or
    above U+0300 can change, so the reflection call is rarely needed.
    """
    text = as_column(text)
    composed = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)
    )
    return F.when(text.rlike(r"[^\x00-\u02ff]"), composed).otherwise(text)


def strip_accents(text: Column | str) -> Column:
    """Normalize to Unicode NFD and remove the combining marks U+0300 to U+036F."""
    text = as_column(text)
    decomposed = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), text, F.lit(False)
    )
    return F.when(
        text.rlike(r"[^\x00-\x7f]"),
        F.regexp_replace(decomposed, r"[\u0300-\u036f]", ""),
    ).otherwise(text)


def normalize_label(text: Column | str) -> Column:
    """Trim, lowercase and NFC-normalize a label. Accents are preserved; empty strings become null."""
    return normalize_nfc(empty_to_null(F.lower(F.trim(text))))
