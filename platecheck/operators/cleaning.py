"""Column cleaning rules of the inspection feed.

Each rule is a function from raw text columns to cleaned ``Column``
expressions, for use on a few columns at a time.  Rules never drop rows;
they null values they cannot trust and add derived flags.
:func:`clean_values` applies all of them to a whole pull in three fused
projections, and :func:`clean_rows` adds the single group backfill shared by
the name and zip rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platecheck.functions.parse import DECIMAL_LITERAL, ISO_DATETIME, lenient_double, lenient_timestamp
from platecheck.functions.text import collapse, digits_only, full_match, squish, strip
from platecheck.operators.backfill import backfill_from_group
from platecheck.schemas import (
    CLEANED_COLS,
    GEO_COLS,
    LAT_RANGE,
    LON_RANGE,
    ROW_ID,
    UNINSPECTED_SENTINEL,
    VALID_BOROS,
    VALID_FLAGS,
    VALID_GRADES,
)


def camis(raw: Column) -> Column:
    """Restaurant id: stripped text of one or more ASCII digits, else NULL."""
    s = strip(raw)
    return F.when(full_match(s, "[0-9]+"), s)


def upper_name(raw: Column) -> Column:
    """Squished, upper-cased text (names, building numbers, streets)."""
    return F.upper(squish(raw))


def boro(raw: Column) -> Column:
    """One of the five borough names exactly (after stripping), else NULL."""
    s = strip(raw)
    return F.when(s.isin(VALID_BOROS), s)


def zipcode(raw: Column) -> Column:
    """Exactly five ASCII digits (after stripping), else NULL."""
    s = strip(raw)
    return F.when(full_match(s, "[0-9]{5}"), s)


def coordinates(lat_raw: Column, lon_raw: Column) -> tuple[Column, Column]:
    """Both parsed coordinates when the pair lies in the city box, else two NULLs."""
    lat = lenient_double(lat_raw)
    lon = lenient_double(lon_raw)
    inside = lat.between(*LAT_RANGE) & lon.between(*LON_RANGE)
    return F.when(inside, lat), F.when(inside, lon)


def geography_code(raw: Column) -> Column:
    """Stripped text without one trailing '.0'; '' and '0' become NULL."""
    s = F.regexp_replace(strip(raw), r"\.0\z", "")
    return F.when(~s.isin("", "0"), s)


def phone(raw: Column) -> Column:
    """Exactly ten digits as ddd-ddd-dddd, else NULL."""
    d = digits_only(raw)
    return F.when(F.length(d) == 10, F.regexp_replace(d, r"\A([0-9]{3})([0-9]{3})([0-9]{4})\z", "$1-$2-$3"))


def inspection_date(raw: Column) -> tuple[Column, Column]:
    """(inspection_date, is_uninspected): the 1900-01-01 sentinel sets the
    flag and nulls the date; the flag is never NULL."""
    parsed = lenient_timestamp(raw)
    uninspected = F.coalesce(parsed == F.lit(UNINSPECTED_SENTINEL).cast("timestamp_ntz"), F.lit(False))
    return F.when(~uninspected, parsed), uninspected


def split_inspection_type(raw: Column) -> tuple[Column, Column]:
    """(program, type): split at the first ' / ', each part stripped, '' is NULL."""
    parts = F.split(raw, " / ", 2)
    program = strip(F.get(parts, 0))
    kind = strip(F.get(parts, 1))
    return F.when(program != "", program), F.when(kind != "", kind)


def action(raw: Column) -> tuple[Column, Column]:
    """(action, is_closed): squished text and a case-insensitive search for
    'closed by dohmh'; NULL action gives false."""
    a = squish(raw)
    return a, F.coalesce(F.lower(a).contains("closed by dohmh"), F.lit(False))


def score(raw: Column) -> Column:
    """Plain decimal literal parsed as a double; negatives become NULL."""
    x = lenient_double(raw)
    return F.when(x >= 0, x)


def grade(raw: Column) -> Column:
    """Stripped, upper-cased letter kept only when it is a valid grade."""
    g = F.upper(strip(raw))
    return F.when(g.isin(VALID_GRADES), g)


def critical_flag(raw: Column) -> tuple[Column, Column]:
    """(critical_flag, is_critical): one of the three flags exactly, and
    true / false / NULL for Critical / Not Critical / anything else."""
    s = strip(raw)
    flag = F.when(s.isin(VALID_FLAGS), s)
    is_critical = F.when(flag == "Critical", F.lit(True)).when(flag == "Not Critical", F.lit(False))
    return flag, is_critical


_STRIPPED = [
    "camis", "dba", "boro", "building", "street", "zipcode", "cuisine_description", "inspection_date",
    "action", "score", "grade", "grade_date", "record_date", "violation_code", "violation_description",
    "critical_flag", "latitude", "longitude", *GEO_COLS,
]
_DATES = ["inspection_date", "grade_date", "record_date"]
_SQUISHED = ["dba", "building", "street", "cuisine_description", "action", "violation_code", "violation_description"]


def _nonempty(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


#: Column that says, per row, which raw values cleaning gave up; see :func:`clean_values`.
CHANGES = "changes"


def clean_values(df: DataFrame, changes: bool = False) -> DataFrame:
    """Apply every rule but the backfill.

    The rules share intermediate values (a stripped text feeds a parse that
    feeds a range test that decides two outputs), so they run as three
    projections: strip every raw text once, then derive each parsed or
    collapsed value once, then assemble the outputs.  Catalyst keeps the
    stages apart because merging them would repeat regular expressions.
    Columns outside the cleaned set (``_row_id``, ``_loaded_at``,
    ``load_date``, ``copies``) pass through unchanged.  With ``changes``, a
    struct of that name holds a flag for each rule that found a raw value and
    nulled it, and for names and secondary dates that were missing already.
    """
    passthrough = [c for c in df.columns if c not in CLEANED_COLS and c not in _STRIPPED and c != "location"]
    passthrough += [c for c in ("_loaded_at", "load_date") if c in df.columns]
    keep = [F.col(c) for c in passthrough]

    s = {c: F.col(f"_s_{c}") for c in _STRIPPED}
    stage1 = df.select(
        *keep,
        *[strip(F.col(c)).alias(f"_s_{c}") for c in _STRIPPED],
        F.col("phone"),
        F.split(F.col("inspection_type"), " / ", 2).alias("_parts"),
    )

    def number(c: str) -> Column:
        return F.when(full_match(s[c], DECIMAL_LITERAL), s[c].try_cast("double"))

    def stamp(c: str) -> Column:
        return F.when(full_match(s[c], ISO_DATETIME), s[c].try_cast("timestamp_ntz"))

    stage2 = stage1.select(
        *keep,
        *[s[c] for c in ["camis", "boro", "zipcode", "critical_flag"]],
        *[collapse(s[c]).alias(f"_q_{c}") for c in _SQUISHED],
        number("latitude").alias("_lat"),
        number("longitude").alias("_lon"),
        number("score").alias("_score"),
        stamp("inspection_date").alias("_date"),
        stamp("grade_date").alias("_grade_date"),
        stamp("record_date").alias("_record_date"),
        F.upper(s["grade"]).alias("_grade"),
        digits_only(F.col("phone")).alias("_phone"),
        strip(F.get(F.col("_parts"), 0)).alias("_program"),
        strip(F.get(F.col("_parts"), 1)).alias("_type"),
        *[F.regexp_replace(s[g], r"\.0\z", "").alias(f"_g_{g}") for g in GEO_COLS],
        *([s[c].isNotNull().alias(f"_has_{c}") for c in _DATES] if changes else []),
    )

    q = {c: _nonempty(F.col(f"_q_{c}")) for c in _SQUISHED}
    sentinel = F.lit(UNINSPECTED_SENTINEL).cast("timestamp_ntz")
    uninspected = F.coalesce(F.col("_date") == sentinel, F.lit(False))
    lat, lon = F.col("_lat"), F.col("_lon")
    inside = lat.between(*LAT_RANGE) & lon.between(*LON_RANGE)
    flag = F.when(s["critical_flag"].isin(VALID_FLAGS), s["critical_flag"])
    phone_out = F.when(
        F.length("_phone") == 10,
        F.regexp_replace("_phone", r"\A([0-9]{3})([0-9]{3})([0-9]{4})\z", "$1-$2-$3"),
    )
    out = {
        "camis": F.when(full_match(s["camis"], "[0-9]+"), s["camis"]),
        "dba": F.upper(q["dba"]),
        "boro": F.when(s["boro"].isin(VALID_BOROS), s["boro"]),
        "building": F.upper(q["building"]),
        "street": F.upper(q["street"]),
        "zipcode": F.when(full_match(s["zipcode"], "[0-9]{5}"), s["zipcode"]),
        "phone": phone_out,
        "cuisine_description": q["cuisine_description"],
        "inspection_date": F.when(~uninspected, F.col("_date")),
        "is_uninspected": uninspected,
        "inspection_program": _nonempty(F.col("_program")),
        "inspection_type": _nonempty(F.col("_type")),
        "action": q["action"],
        "is_closed": F.coalesce(F.lower(q["action"]).contains("closed by dohmh"), F.lit(False)),
        "score": F.when(F.col("_score") >= 0, F.col("_score")),
        "grade": F.when(F.col("_grade").isin(VALID_GRADES), F.col("_grade")),
        "grade_date": F.col("_grade_date"),
        "record_date": F.col("_record_date"),
        "violation_code": q["violation_code"],
        "violation_description": q["violation_description"],
        "critical_flag": flag,
        "is_critical": F.when(flag == "Critical", F.lit(True)).when(flag == "Not Critical", F.lit(False)),
        "latitude": F.when(inside, lat),
        "longitude": F.when(inside, lon),
        **{g: F.when(~F.col(f"_g_{g}").isin("", "0"), F.col(f"_g_{g}")) for g in GEO_COLS},
    }
    extra = [F.col(c) for c in passthrough if c not in CLEANED_COLS]
    if changes:
        given = {c: s[c].isNotNull() for c in ["camis", "boro", "zipcode"]} | {"grade": F.col("_grade").isNotNull()}
        given |= {c: F.col(f"_has_{c}") for c in _DATES}
        parsed = out | {"inspection_date": F.col("_date")}
        extra.append(F.struct(
            *[(had & parsed[c].isNull()).alias(f"{c}_nulled") for c, had in given.items()],
            *[(~given[c]).alias(f"{c}_missing") for c in ["grade_date", "record_date"]],
            F.coalesce(s["camis"] == "", F.lit(False)).alias("camis_blank"),
            F.coalesce(F.col("_score") < 0, F.lit(False)).alias("score_negative"),
            out["dba"].isNull().alias("dba_missing"),
        ).alias(CHANGES))
    ordered = [out[c].alias(c) if c in out else F.col(c) for c in CLEANED_COLS if c in out or c in passthrough]
    return stage2.select(*extra, *ordered)


def clean_rows(df: DataFrame, order_col: str = ROW_ID, donor_rows: DataFrame | None = None, changes: bool = False,
               within: tuple[str, ...] = ()) -> DataFrame:
    """All cleaning rules, including the name and zip backfill by restaurant.

    ``donor_rows`` (raw rows) may supply the backfill values instead of
    ``df``: for deduplicated input, the raw pull gives the same first values
    and only its id, name and zip columns are read.  A restaurant has few
    different ones, so each is cleaned once.  Values are only taken from rows
    that are equal in the columns ``within``.
    """
    donors = None
    if donor_rows is not None:
        values = donor_rows.groupBy(*within, "camis", "dba", "zipcode").agg(F.min(order_col).alias(order_col))
        donors = values.withColumns({"camis": camis(F.col("camis")), "dba": upper_name(F.col("dba")), "zipcode": zipcode(F.col("zipcode"))})
    return backfill_from_group(clean_values(df, changes), [*within, "camis"], order_col, ["dba", "zipcode"], donors)
