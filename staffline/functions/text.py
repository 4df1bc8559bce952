"""Column expressions for the load rules: text limits, strict dates and natural keys.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation on the executors; nothing here calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text dates in the feeds must be exactly four digits, '-', two digits, '-', two digits.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def over_limit(c: str | Column, limit: int) -> Column:
    """True when the text is longer than ``limit`` characters once trailing spaces are dropped."""
    return F.length(F.rtrim(col(c))) > F.lit(limit)


def stored_text(c: str | Column, limit: int | None) -> Column:
    """The value a bounded text column stores: surplus trailing spaces beyond the limit are cut.

    Spaces within the limit are kept, so 'Oslo ' stays 'Oslo ' under a limit of 100.
    """
    if limit is None:
        return col(c)
    return F.when(F.length(col(c)) > F.lit(limit), F.substring(col(c), 1, limit)).otherwise(col(c))


def strict_date(c: str | Column) -> Column:
    """The date written in the text, or NULL unless it is a real date in exactly yyyy-MM-dd."""
    text = col(c)
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def bad_date(c: str | Column) -> Column:
    """True for a non-NULL text that is not a real yyyy-MM-dd date."""
    return col(c).isNotNull() & strict_date(c).isNull()


def upper_key(c: str | Column) -> Column:
    """Case-insensitive lookup form: upper-cased, untrimmed."""
    return F.upper(col(c))


def person_key(first: str | Column, last: str | Column) -> Column:
    """'FIRST LAST' in upper case; NULL when a part is NULL."""
    return F.upper(F.concat(col(first), F.lit(" "), col(last)))


def person_birth_key(first: str | Column, last: str | Column, birth_text: str | Column) -> Column:
    """'FIRST LAST YYYY-MM-DD' in upper case; NULL when a part is NULL."""
    return F.upper(F.concat(col(first), F.lit(" "), col(last), F.lit(" "), col(birth_text)))


def stored_person_birth_key(first: str | Column, last: str | Column, birth: str | Column) -> Column:
    """The same key built from stored columns, the birth date written yyyy-MM-dd."""
    return person_birth_key(first, last, F.date_format(col(birth), "yyyy-MM-dd"))


def generated_email(first: str | Column, last: str | Column, domain: str) -> Column:
    """A recruiter's address: lower(first) '.' lower(last) '@' domain."""
    return F.concat(F.lower(col(first)), F.lit("."), F.lower(col(last)), F.lit("@" + domain))
