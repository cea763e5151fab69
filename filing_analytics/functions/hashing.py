"""Java ``String.hashCode`` as a JVM-side column expression.

The hash is ``h = 31 * h + u`` over the UTF-16 code units ``u`` of the
string, starting from 0 and wrapping modulo 2^32, read as a signed 32-bit
integer. Spark's built-in ``java_method`` calls the JDK's own
``java.util.Objects.hashCode`` on the string inside the executor JVM, so the
value is exactly Java's and no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_hash(col: Column | str) -> Column:
    """Signed 32-bit Java string hash of a string column, as bigint; null stays null."""
    s = _col(col)
    h = F.java_method(F.lit("java.util.Objects"), F.lit("hashCode"), s).cast("bigint")
    return F.when(s.isNull(), F.lit(None).cast("bigint")).otherwise(h)


def java_hash_bucket(col: Column | str, buckets: int) -> Column:
    """Non-negative remainder of the Java string hash modulo ``buckets`` (int)."""
    return F.pmod(java_hash(col), F.lit(buckets)).cast("int")
