"""Column expressions used by the table builders.

Every function takes and returns ``Column`` objects (or column names), so it stays inside
Spark's generated code and can be applied to any table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Control characters removed from free text: C0 controls except tab, line feed and
# carriage return, then DEL and the C1 controls (U+007F to U+009F).
CONTROL_CHARS = "[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F\\x7F-\\x9F]"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nested_field(c: ColumnOrName, *names: str) -> Column:
    """Null-safe read of a nested struct field: a null parent gives null."""
    out = _col(c)
    for name in names:
        out = out.getField(name)
    return out


def pick_translation(items: ColumnOrName, locale: ColumnOrName) -> Column:
    """Translation of the first item whose locale equals ``locale`` exactly, else of the first item.

    The structs are coalesced before the field is read, so a matching item whose translation
    is null gives null rather than falling back. An empty or null list gives null.
    """
    arr = _col(items)
    loc = _col(locale)
    matched = F.get(F.filter(arr, lambda x: x.getField("locale") == loc), 0)
    return F.coalesce(matched, F.get(arr, 0)).getField("translation")


def first_or_scalar(c: ColumnOrName) -> Column:
    """Unwrap raw JSON id text: a list gives its first element, ``[]`` gives null, a scalar stays."""
    raw = _col(c)
    return F.when(raw.startswith("["), F.get_json_object(raw, "$[0]")).otherwise(raw)


def to_id(c: ColumnOrName) -> Column:
    """Lenient integer parse: decimal text truncates toward zero; bad or out-of-range text is null."""
    return _col(c).try_cast("decimal(38,9)").try_cast("bigint")


def fold_case(c: ColumnOrName, upper: bool = False) -> Column:
    """Lower-case (or upper-case) text with Unicode rules; null stays null."""
    return F.upper(_col(c)) if upper else F.lower(_col(c))


def socket_key(name: ColumnOrName, reference: ColumnOrName) -> Column:
    """Socket business key ``{charger name}_{physical reference}``, a null part written as ``None``."""
    return F.concat(
        F.coalesce(_col(name), F.lit("None")), F.lit("_"), F.coalesce(_col(reference), F.lit("None"))
    )


def sub_session_key(session_id: ColumnOrName, n: ColumnOrName) -> Column:
    """Key of a session's n-th day: ``{id}_{n}`` with n zero-padded to at least two digits."""
    return F.format_string("%s_%02d", _col(session_id), _col(n))


def to_kilo(c: ColumnOrName) -> Column:
    """Watts to kilowatts, watt-hours to kilowatt-hours; NaN stays NaN."""
    return _col(c).cast("double") / F.lit(1000.0)


def parse_instant(c: ColumnOrName) -> Column:
    """ISO 8601 text with an offset (or Z) to an instant; unparseable text gives null."""
    return _col(c).try_cast("timestamp")


def wall_clock(c: ColumnOrName) -> Column:
    """The date-time written in the text with its offset dropped, not converted."""
    return _col(c).try_cast("timestamp_ntz")


def elapsed_micros(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Exact microseconds from ``start`` to ``end``; null if either is null."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def elapsed_wall_micros(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Exact microseconds between two wall-clock times, whatever the session's time zone."""
    seconds = (_col(end) - _col(start)).cast("interval second").cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("bigint")


def duration(start: ColumnOrName, end: ColumnOrName, unit: str = "minutes") -> Column:
    """Unrounded elapsed seconds or minutes between two instants (negative when reversed)."""
    divisor = {"seconds": MICROS_PER_SECOND, "minutes": MICROS_PER_MINUTE}[unit]
    return elapsed_micros(start, end).cast("double") / F.lit(float(divisor))


def round_minutes(micros: ColumnOrName) -> Column:
    """Microseconds as minutes rounded half-even to two places.

    Whole steps of 0.02 minutes are counted in integers, so that only a short, exact rest is rounded.
    """
    whole, step = _col(micros).cast("bigint"), MICROS_PER_MINUTE // 50
    rest = F.rint((whole % step).cast("double") / F.lit(step / 2))
    return (F.call_function("div", whole, F.lit(step)) * 2 + rest) / F.lit(100.0)


def hour_label(wall: ColumnOrName) -> Column:
    """``HH:00`` label of a wall-clock time."""
    return F.concat(F.lpad(F.hour(_col(wall)).cast("string"), 2, "0"), F.lit(":00"))


def day_label(wall: ColumnOrName) -> Column:
    """``yyyy-MM-dd`` label of a wall-clock time."""
    return F.to_date(_col(wall)).cast("string")


def day_overlap(start: ColumnOrName, end: ColumnOrName, day: ColumnOrName) -> Column:
    """Minutes of the interval ``[start, end]`` that fall on calendar ``day``, rounded to 2 places.

    ``start`` and ``end`` are wall-clock timestamps; the day runs from its midnight to the next.
    """
    d = _col(day)
    day_start = d.cast("timestamp_ntz")
    day_end = F.date_add(d, 1).cast("timestamp_ntz")
    seg_start = F.greatest(day_start, _col(start))
    seg_end = F.least(day_end, _col(end))
    return round_minutes(elapsed_wall_micros(seg_start, seg_end))


def blank_to_boolean(c: ColumnOrName) -> Column:
    """Text flag to boolean: ``true``/``false`` in any case; blank, null and other text give null."""
    low = F.lower(_col(c))
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def nan_to_null(c: ColumnOrName) -> Column:
    """Floating NaN becomes null; other values pass unchanged."""
    v = _col(c)
    return F.when(~F.isnan(v), v)


def allocate_energy(metered: ColumnOrName, total: ColumnOrName, ordinal: ColumnOrName) -> Column:
    """Energy of a day row: the metered value if any, else the session total on day 1, else 0."""
    return (
        F.when(_col(metered).isNotNull(), _col(metered))
        .when(_col(ordinal) == 1, _col(total))
        .otherwise(F.lit(0.0))
    )


def strip_control_chars(c: ColumnOrName) -> Column:
    """Remove control characters, keeping tab, line breaks and every letter."""
    return F.regexp_replace(_col(c), CONTROL_CHARS, "")
