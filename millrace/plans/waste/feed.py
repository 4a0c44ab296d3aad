"""Parse the yarn plant's waste feed, which arrives as paginated JSON."""

from dataclasses import dataclass, replace
from datetime import date, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.dates import get_week_start_date
from millrace.functions.numbers import QUANTITY_TYPE, parse_number
from millrace.functions.text import clean_text
from millrace.operators.columns import derive, project
from millrace.sources.inbox import filter_by_extension

# Field names in the source feed.
TIME_FIELD = "field_9"
TEXT_FIELDS = {
    "shift": "Title",
    "machine": "field_3",
    "lot": "field_4",
    "reason_category": "field_6",
    "reason_code": "field_7",
    "user_code": "field_8",
    "sub_reason": "SubReason",
}
NUMBER_FIELDS = {"lbs": "field_2", "packages": "field_5"}

UNDEFINED = "Undefined"

_TIME_PATTERN = r"^(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9])Z\z"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


@dataclass(frozen=True)
class WastePeriod:
    """The inclusive date range that a waste job covers."""

    first: date = date(2025, 8, 3)
    last: date = date(2026, 1, 17)

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError("first is after last")

    def in_whole_weeks(self) -> Self:
        """Expand the period to Sunday-Saturday weeks so history tables never get partial weeks."""
        saturday = get_week_start_date(self.last) + timedelta(days=6)
        return replace(self, first=get_week_start_date(self.first), last=saturday)


def parse_pages(files: DataFrame) -> DataFrame:
    """Parse the JSON files into one typed row per entry, numbered by ``entry_no`` within its page.

    ``problem`` is set for malformed pages (one row each) and entries without a valid timestamp.
    """
    text = F.btrim(
        F.try_validate_utf8(F.col("content").cast("string")), F.lit(_BYTE_ORDER_MARK)
    )
    pages = project(filter_by_extension(files, ["json"]), "path", "modified", text=text)
    # Parse entries as variants so a type mismatch in one does not affect the others. Variants reject
    # duplicate keys, so such pages fall back to per-entry parsing, which keeps the last value.
    fields = [TIME_FIELD, *TEXT_FIELDS.values(), *NUMBER_FIELDS.values()]
    entry_schema = ", ".join(f"{field} variant" for field in fields)
    fallback_entries = F.transform(
        _parse_page_entries("string"),
        lambda entry: F.to_variant_object(F.from_json(entry, entry_schema)),
    )
    parsed = F.explode_outer(
        F.array(F.coalesce(_parse_page_entries("variant"), fallback_entries))
    )
    pages = derive(
        project(pages, "path", "modified", entries=parsed), broken="entries IS NULL"
    )
    entries = pages.selectExpr("*", "posexplode_outer(entries) AS (index, entry)")
    timestamp_text = F.regexp_extract(_extract_text(TIME_FIELD), _TIME_PATTERN, 1)
    typed_entries = project(
        entries.where("broken OR index IS NOT NULL"),
        "path",
        "modified",
        "broken",
        entry_no="index + 1",
        entered_at=timestamp_text.try_cast("timestamp_ntz"),
        **{name: _extract_text(field) for name, field in TEXT_FIELDS.items()},
        **{name: _extract_number(field) for name, field in NUMBER_FIELDS.items()},
    )
    problem = "CASE WHEN broken THEN 'broken page' WHEN entered_at IS NULL THEN 'no valid time' END"
    return derive(typed_entries, problem=problem).drop("broken")


def set_aside(parsed: DataFrame) -> DataFrame:
    """Return the location and rejection reason of each malformed page or invalid timestamp."""
    return parsed.where("problem IS NOT NULL").select("path", "entry_no", "problem")


def get_valid_waste_entries(
    parsed: DataFrame, machines: DataFrame, period: WastePeriod | None = None
) -> DataFrame:
    """Return valid entries with machine type and ``category``, optionally filtered to a period."""
    entries = parsed.where("entered_at IS NOT NULL")
    if period:
        entries = entries.where(
            F.to_date("entered_at").between(period.first, period.last)
        )
    enriched = entries.join(
        machines.select("machine", "machine_type"), "machine", "left"
    )
    return project(
        enriched.fillna({"machine_type": ""}),
        "path",
        "entry_no",
        "entered_at",
        "shift",
        "machine",
        "machine_type",
        "lot",
        "lbs",
        "packages",
        "reason_category",
        "reason_code",
        "sub_reason",
        "user_code",
        category=f"""IF(reason_category = '', '{UNDEFINED}',
                        concat_ws('.', reason_category, reason_code, machine_type))""",
        modified="modified",
    )


def _parse_page_entries(entry_type: str) -> Column:
    """Parse the entries in the ``text`` column, or return null unless it is exactly one valid page.

    Spark ignores content after the first JSON value. To detect it, wrap the text in an array with a
    sentinel that must parse as the second element. The sentinel is the text's hash to prevent spoofing.
    """
    sentinel = F.xxhash64("text")
    wrapped_json = F.concat(
        F.lit("["), "text", F.lit(', {"seal": '), sentinel.cast("string"), F.lit("}]")
    )
    schema = f"array<struct<value array<{entry_type}>, seal string>>"
    validated = F.filter(
        F.array(F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)),
        lambda elements: F.get(elements, 1)["seal"] == sentinel.cast("string"),
    )
    return F.get(validated, 0)[0]["value"]


def _extract_text(field: str) -> Column:
    return clean_text(f"try_variant_get(entry, '$.{field}', 'string')")


def _extract_number(field: str) -> Column:
    """Extract a quantity from a JSON number in any notation or from a plain numeric string."""
    json_value = F.expr(f"to_json(try_variant_get(entry, '$.{field}'))")
    is_string = json_value.startswith('"')
    return F.when(is_string, parse_number(_extract_text(field))).otherwise(
        json_value.try_cast(QUANTITY_TYPE)
    )
