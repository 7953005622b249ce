"""Column expressions that clean the raw text of the engagement exports.

Everything here builds ordinary Spark ``Column`` expressions: no Python runs per
row, the work stays inside whole-stage code generation, and Catalyst can prune
any cleaned column a query does not need.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from receiptlens.functions.mailbox import MAILBOX_PATTERN, NAME_ADDR_PARTS_PATTERN

# Field texts that a CSV reader with default missing-value handling reads as
# missing.  Matching is exact: no trimming, case as listed.
NA_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>")

# Address text is searched only in its first 998 characters, the RFC 5322
# line-length limit; this also bounds the regular-expression work per value.
MAILBOX_SEARCH_CHARS = 998

# An amount is the first run of digits, a dot and digits in the text.
AMOUNT_PATTERN = r"[0-9]+\.[0-9]+"

# Accepted date texts.
_DATE_PLAIN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d(?:\.\d{1,6})?)\z"
_DATE_OFFSET = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):([0-5]\d)([+-])(\d{2}):(\d{2})\z"
_DATE_MONTH_FIRST = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})\z"

# Signed amount: optional '-', optional '$' or 'USD ', digits with optional
# thousands groups, optional one or two decimals (or '.dd' alone), optional ' EUR'.
_SIGNED_AMOUNT = r"^(-?)(\$|USD )?((?:\d{1,3}(?:,\d{3})+|\d+)(?:\.\d{1,2})?|\.\d{2})( EUR)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def na_null(c: str | Column) -> Column:
    """The text, or NULL when it is one of the missing-value tokens."""
    c = _col(c)
    return F.when(c.isin(*NA_TOKENS), F.lit(None).cast("string")).otherwise(c)


def try_parse_timestamp(c: str | Column) -> Column:
    """Date text to a UTC ``TIMESTAMP_NTZ``, NULL when it can't be read.

    Forms: ``yyyy-MM-dd HH:mm:ss[.f{1,6}]`` (UTC), ``yyyy-MM-ddTHH:mm:ss+HH:MM``
    or ``-HH:MM`` (shifted to UTC) and ``MM/dd/yyyy HH:mm`` (UTC).  Calendar
    checks are strict, so ``2024-02-30 10:00:00`` gives NULL.  The result does
    not depend on the session time zone.

    The form is recognised by at most three anchored patterns; the fields then
    sit at fixed positions and are cut out with ``substring``, which is much
    cheaper than capturing groups.
    """
    t = na_null(c)
    plain, offset, month_first = t.rlike(_DATE_PLAIN), t.rlike(_DATE_OFFSET), t.rlike(_DATE_MONTH_FIRST)

    def part(pos: int, n: int) -> Column:
        return F.substring(t, pos, n).cast("int")

    year = F.when(month_first, part(7, 4)).otherwise(part(1, 4))
    month = F.when(month_first, part(1, 2)).otherwise(part(6, 2))
    day = F.when(month_first, part(4, 2)).otherwise(part(9, 2))
    hour = F.when(month_first, part(12, 2)).otherwise(part(12, 2))
    minute = F.when(month_first, part(15, 2)).otherwise(part(15, 2))
    second = (F.when(plain, F.substring(t, 18, 9)).when(offset, F.substring(t, 18, 2))
              .otherwise(F.lit("0")).cast("decimal(16,6)"))
    local = F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
    off_h, off_m = part(21, 2), part(24, 2)
    sign = F.when(F.substring(t, 20, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    shifted = local - F.make_dt_interval(F.lit(0), sign * off_h, sign * off_m, F.lit(0))
    return (F.when(plain | month_first, local)
            .when(offset & (off_h <= 23) & (off_m <= 59), shifted))


def hour_start(ts: str | Column) -> Column:
    """Start of the hour of a ``TIMESTAMP_NTZ``, computed from its own fields (no time zone involved)."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds, fractions kept, for ``TIMESTAMP_NTZ`` values (no time zone involved)."""
    return (F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(1_000_000.0)).cast("double")


def date_unreadable(c: str | Column) -> Column:
    """True when the text is present (not NULL or a missing token) but can't be read."""
    return na_null(c).isNotNull() & try_parse_timestamp(c).isNull()


def parse_timestamp(c: str | Column) -> Column:
    """Like ``try_parse_timestamp`` but fails the running job on unreadable text.

    A load must not silently turn a bad date into NULL: the error stops the job
    before anything is written.  The parse is evaluated once; the error branch
    only runs for rows that did not parse.
    """
    failure = F.when(na_null(c).isNotNull(), F.raise_error(F.concat(F.lit("unreadable date: "), _col(c))))
    return F.coalesce(try_parse_timestamp(c), failure.cast("timestamp_ntz"))


def parse_amount(c: str | Column) -> Column:
    """First digits-dot-digits run of the text as a double, else NULL.

    Signs and thousands separators are lost on purpose: ``-3.25`` gives 3.25,
    ``1,234.56`` gives 234.56, ``12`` and ``.50`` give NULL.  Never NaN.
    """
    run = F.regexp_substr(na_null(c), F.lit(AMOUNT_PATTERN))
    return F.when(run != "", run.try_cast("double"))


def signed_amount(c: str | Column) -> Column:
    """Amount keeping sign and thousands, as ``DECIMAL(18,2)``; NULL unless the trimmed text is well formed."""
    t = F.trim(na_null(c))
    ok = t.rlike(_SIGNED_AMOUNT)
    digits = F.regexp_replace(F.regexp_extract(t, _SIGNED_AMOUNT, 3), ",", "")
    magnitude = digits.try_cast("decimal(18,2)")
    value = F.when(F.regexp_extract(t, _SIGNED_AMOUNT, 1) == "-", -magnitude).otherwise(magnitude)
    return F.when(ok, value.cast("decimal(18,2)"))


def amount_currency(c: str | Column) -> Column:
    """'EUR' for an ' EUR' suffix, 'USD' for a '$' or 'USD ' prefix, else NULL (only for well-formed text)."""
    t = F.trim(na_null(c))
    ok = signed_amount(c).isNotNull()
    return (F.when(ok & (F.regexp_extract(t, _SIGNED_AMOUNT, 4) != ""), F.lit("EUR"))
            .when(ok & (F.regexp_extract(t, _SIGNED_AMOUNT, 2) != ""), F.lit("USD")))


def extract_mailbox(c: str | Column) -> Column:
    """Leftmost RFC 822 style mailbox in the text, display name kept, else NULL."""
    head = F.substring(na_null(c), 1, MAILBOX_SEARCH_CHARS)
    found = F.regexp_substr(head, F.lit(MAILBOX_PATTERN))
    return F.when(found != "", found)


def email_domain(mailbox: str | Column) -> Column:
    """Domain of a cleaned mailbox by the position formula of the analytics questions.

    With ``a`` the position of the first '@' and ``g`` that of the first '>'
    (0 if none): if ``g > 0`` the ``g - a - 1`` characters after the '@'
    (empty when that is not positive), else all text after the first '@'.
    Case and quotes are kept.
    """
    m = _col(mailbox)
    a = F.instr(m, "@")
    g = F.instr(m, ">")
    n = g - a - 1
    return (F.when(m.isNull(), F.lit(None).cast("string"))
            .when(g > 0, F.when(n > 0, F.substring(m, a + 1, n)).otherwise(F.lit("")))
            .otherwise(F.substring(m, a + 1, 2147483647)))


def display_name(mailbox: str | Column) -> Column:
    """Display name of a name-addr mailbox: phrase trimmed, quotes dropped, escapes resolved; NULL otherwise."""
    m = _col(mailbox)
    phrase = F.trim(F.regexp_extract(m, NAME_ADDR_PARTS_PATTERN, 1))
    unquoted = F.regexp_replace(phrase, r'"([^"\\]*(?:\\.[^"\\]*)*)"', "$1")
    unescaped = F.regexp_replace(unquoted, r"\\(.)", "$1")
    return F.when(m.rlike(NAME_ADDR_PARTS_PATTERN), unescaped)


def bare_address(mailbox: str | Column) -> Column:
    """The addr-spec of a mailbox: between '<' and '>' for a name-addr, else the mailbox itself."""
    m = _col(mailbox)
    return F.when(m.rlike(NAME_ADDR_PARTS_PATTERN), F.regexp_extract(m, NAME_ADDR_PARTS_PATTERN, 2)).otherwise(m)


def recipient(mailbox: str | Column) -> Column:
    """Case-insensitive recipient key: the lower-cased bare address."""
    return F.lower(bare_address(mailbox))
