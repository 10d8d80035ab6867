"""Column expressions for web-server access logs.

Everything here is a built-in Spark expression, so it runs inside whole-stage
codegen and never starts a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Apache common/combined log line: client, ident, user, [time], "method target
# protocol", three-digit status, size or "-". Anchored at the start only, so a
# referer, an agent or a trailing carriage return may follow.
LOG_PATTERN = r'^(\S+) \S+ \S+ \[([^\]]+)\] "(\S+) (\S+) \S+" (\d{3}) (\d+|-)'

# Time text as logged: day/English month/year:hour:minute:second and a +hhmm or
# -hhmm offset from UTC.
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

# French labels of the status classes, as printed by the original report.
STATUS_SUCCESS = "Succès"
STATUS_REDIRECT = "Redirection"
STATUS_CLIENT_ERROR = "Erreur client"
STATUS_SERVER_ERROR = "Erreur serveur"
STATUS_OTHER = "Autre"

DEFAULT_MIN_ERROR_STATUS = 400

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86400


def matches_log_format(value: Column | str = "value") -> Column:
    """True when the line is a request line the log jobs keep."""
    line = F.col(value) if isinstance(value, str) else value
    return line.rlike(LOG_PATTERN)


def log_field(name: str, value: Column | str = "value") -> Column:
    """One typed field of a line that matches LOG_PATTERN.

    status becomes an int (so ``099`` is 99); size_bytes a bigint that is NULL
    for ``-`` or for a number beyond the 64-bit range.

    Only valid for lines that match the pattern. The fields are then found by
    position instead of running the regular expression once per field: in the
    pattern every ``\\S+`` is followed by a single space, so each token is the
    run up to the next space, the time text runs from ``[`` to the first
    ``]``, and the size is the run of digits (or ``-``) that starts the token
    after the status. Plain string scans are several times cheaper than a
    regular-expression match, which matters on terabytes of log text.
    """
    col = F.col(value) if isinstance(value, str) else value
    if name == "ip":
        return F.substring_index(col, " ", 1).alias(name)
    # Text after the third space: "[time] \"method target protocol\" status size..."
    bracketed = F.substring(col, F.length(F.substring_index(col, " ", 3)) + 2, 1 << 30)
    time_text = F.substring_index(F.substring(bracketed, 2, 1 << 30), "]", 1)
    if name == "time_text":
        return time_text.alias(name)
    # Text after '] "': "method target protocol\" status size..."
    request = F.substring(bracketed, F.length(time_text) + 5, 1 << 30)

    def token(i: int) -> Column:
        return F.substring_index(F.substring_index(request, " ", i), " ", -1)

    if name == "method":
        return token(1).alias(name)
    if name == "resource":
        return token(2).alias(name)
    if name == "status":
        return token(4).try_cast("int").alias(name)
    if name == "size_bytes":
        digits = F.regexp_extract(token(5), r"^\d+", 0)
        return F.when(digits != "", digits.try_cast("bigint")).alias(name)
    raise ValueError(f"unknown log field {name!r}")


def referring_page(value: Column | str = "value") -> Column:
    """The quoted page that follows the size in a log line; empty if there is none."""
    return F.regexp_extract(value, LOG_PATTERN + ' "([^"]*)"', 7)


def user_agent(value: Column | str = "value") -> Column:
    """The quoted agent that follows the referring page in a log line; empty if there is none."""
    return F.regexp_extract(value, LOG_PATTERN + ' "[^"]*" "([^"]*)"', 7)


def status_class(status: Column | str = "status") -> Column:
    """French class label of an HTTP status code."""
    s = F.col(status) if isinstance(status, str) else status
    return (
        F.when(s.between(200, 299), F.lit(STATUS_SUCCESS))
        .when(s.between(300, 399), F.lit(STATUS_REDIRECT))
        .when(s.between(400, 499), F.lit(STATUS_CLIENT_ERROR))
        .when(s.between(500, 599), F.lit(STATUS_SERVER_ERROR))
        .otherwise(F.lit(STATUS_OTHER))
    )


def is_error(status: Column | str = "status", min_status: int = DEFAULT_MIN_ERROR_STATUS) -> Column:
    """Error responses: status at or above min_status, with no upper bound."""
    s = F.col(status) if isinstance(status, str) else status
    return s >= F.lit(min_status)


def event_time(time_text: Column | str = "time_text") -> Column:
    """The instant a request happened, from its logged time text.

    The offset in the text is honoured, so the result does not depend on the
    session time zone. NULL when the text cannot be read.
    """
    t = F.col(time_text) if isinstance(time_text, str) else time_text
    return F.try_to_timestamp(t, F.lit(LOG_TIME_FORMAT))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding ts, as a timestamp.

    Computed on epoch seconds so that it is the UTC hour whatever the session
    time zone is.
    """
    secs = F.unix_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(_SECONDS_PER_HOUR)))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of ts, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(_SECONDS_PER_DAY)).cast("int"))


def path_of(resource: Column | str = "resource") -> Column:
    """The target without its query string: everything before the first '?'."""
    r = F.col(resource) if isinstance(resource, str) else resource
    return F.substring_index(r, "?", 1)


_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def client_key(ip: Column | str = "ip") -> Column:
    """Client address with surrounding whitespace removed and ASCII letters lower-cased.

    Folds the spelling of IPv6 addresses and host names; no other rewriting.
    """
    c = F.col(ip) if isinstance(ip, str) else ip
    stripped = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.translate(stripped, _ASCII_UPPER, _ASCII_LOWER)
