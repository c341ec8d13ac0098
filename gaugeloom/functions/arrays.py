"""Functions for daily time series stored as arrays, one element per calendar day."""

from gaugeloom.functions.dates import DAYS_PER_WEEK, day_offset_in_week, week_number


def let(name: str, value: str, body: str) -> str:
    """Bind `value` to `name` in `body`, so it is evaluated once even if a lambda references it repeatedly."""
    return f"transform(array({value}), {name} -> {body})[0]"


def total(values: str) -> str:
    """Sum an array of numbers."""
    return f"aggregate({values}, 0D, (so_far, term) -> so_far + term)"


def has_nulls(values: str) -> str:
    """Check an array of doubles for nulls. Searching for NaN, which must not occur, is faster than a lambda."""
    return f"(array_contains({values}, double('NaN')) IS NULL)"


def null_count(values: str) -> str:
    return f"if({has_nulls(values)}, size({values}) - size(array_compact({values})), 0)"


def drop_first(values: str) -> str:
    return f"slice({values}, 2, size({values}))"


def differences(values: str) -> str:
    """Compute first differences. The result is one element shorter than the input."""
    lagged = f"slice({values}, 1, size({values}) - 1)"
    return f"zip_with({drop_first(values)}, {lagged}, (today, yesterday) -> today - yesterday)"


def densify(entries: str, key: str, start: str, end: str) -> str:
    """Reindex structs by their `key` field from `start` to `end` inclusive, with null for missing keys.

    The key is a date or an integer, and the structs must be sorted and unique by it. Structs outside the range are
    dropped.
    """
    gap_size = f"int(entry.{key} - if(place = 0, {start}, known[place - 1].{key} + 1))"
    padded = f"flatten(transform(known, (entry, place) -> concat(array_repeat(NULL, {gap_size}), array(entry))))"
    n_trailing = f"int({end} - coalesce(try_element_at(known, -1).{key}, {start} - 1))"
    return let(
        "known",
        f"filter(coalesce({entries}, array()), entry -> entry.{key} >= {start} AND entry.{key} <= {end})",
        f"if(size(known) = int({end} - {start}) + 1, known, concat({padded}, array_repeat(NULL, {n_trailing})))",
    )


def reindex_daily(days: str, start: str, end: str) -> str:
    """Reindex structs with a `day` date field to one element per day from `start` to `end` inclusive."""
    return densify(days, "day", start, end)


def reindex_weeks_to_daily(weeks: str, field: str, start: str, end: str) -> str:
    """Flatten structs with a `week` number and seven values in `field` to one value per day, `start` through `end`."""
    all_weeks = densify(weeks, "week", week_number(start), week_number(end))
    days = f"flatten(transform({all_weeks}, entry -> coalesce(entry.{field}, array_repeat(NULL, {DAYS_PER_WEEK}))))"
    return (
        f"slice({days}, {day_offset_in_week(start)} + 1, datediff({end}, {start}) + 1)"
    )


def interpolate_gaps(values: str) -> str:
    """Fill each interior gap by quadratic interpolation through the two known points before it and the one after it.

    Falls back to linear interpolation if only one known point precedes the gap. Leading and trailing nulls are kept.
    A single pass finds the boundaries of the non-null runs (`turns` in the SQL); each run is then copied as one slice.
    """
    is_boundary = f"(get({values}, t - 1) IS NULL) != (get({values}, t) IS NULL)"
    boundaries = f"filter(sequence(0, size({values})), t -> {is_boundary})"
    t1, t2 = "(turn - 1)", "turns[place + 1]"
    t0 = f"if(turns[place - 1] < {t1}, turn - 2, get(turns, place - 2) - 1)"
    y0, y1, y2 = (f"get({values}, {t})" for t in (t0, t1, t2))
    slope = f"(({y2} - {y1}) / ({t2} - {t1}))"
    quadratic_coef = (
        f"coalesce(({slope} - ({y1} - {y0}) / ({t1} - {t0})) / ({t2} - {t0}), 0D)"
    )
    gap = f"named_struct('y', {y1}, 't', {t1}, 'after', {t2}, 'slope', {slope}, 'bend', {quadratic_coef})"
    parabola = "gap.y + (t - gap.t) * (gap.slope + (t - gap.after) * gap.bend)"
    segment = f"""CASE
        WHEN place % 2 = 0 THEN slice({values}, turn + 1, {t2} - turn)
        WHEN place = size(turns) - 1 THEN array_repeat(NULL, size({values}) - turn)
        ELSE {let("gap", gap, f"transform(sequence(turn, gap.after - 1), t -> {parabola})")} END"""
    filled = f"concat(array_repeat(NULL, turns[0]), flatten(transform(turns, (turn, place) -> {segment})))"
    return f"if({has_nulls(values)} AND array_max({values}) IS NOT NULL, {let('turns', boundaries, filled)}, {values})"


def fill_nulls_with_zero(values: str) -> str:
    return f"if({has_nulls(values)}, transform({values}, element -> coalesce(element, 0D)), {values})"
