"""Flatten settings documents, validate them against a template and cast them to its types."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.numbers import parse_number
from millrace.functions.text import clean_text
from millrace.operators.aggregates import summarize
from millrace.operators.columns import derive, project, union_by_name
from millrace.sources import decoders
from millrace.sources.documents import decode_files
from millrace.sources.inbox import filter_by_extension

# Strings accepted as booleans (case-insensitive).
TRUE_STRINGS = ("true", "yes", "y", "1")
FALSE_STRINGS = ("false", "no", "n", "0")

SETTING_TYPES = ("number", "boolean", "null", "string")


class Setting(NamedTuple):
    """A setting's full dotted name and its value type, one of :data:`SETTING_TYPES`."""

    name: str
    type: str


@dataclass(frozen=True)
class SettingsTemplate:
    """The exact set of settings that every document must contain."""

    settings: tuple[Setting, ...] = (
        Setting("parameters.minimum_weeks", "number"),
        Setting("parameters.target_weeks", "number"),
        Setting("parameters.waste_pct", "number"),
        Setting("run_sizes.creel.lbs", "number"),
        Setting("run_sizes.creel.max", "null"),
        Setting("export.enabled", "boolean"),
        Setting("export.folder", "string"),
    )

    def __post_init__(self) -> None:
        names = [name for name, _ in self.settings]
        if not names or any(
            setting_type not in SETTING_TYPES for _, setting_type in self.settings
        ):
            raise ValueError(
                f"a template needs settings, each of a type in {SETTING_TYPES}"
            )
        for name in names:
            if names.count(name) > 1 or any(
                other.startswith(f"{name}.") for other in names
            ):
                raise ValueError(
                    f"{name} is listed twice, or also holds other settings"
                )


def read_documents(files: DataFrame) -> DataFrame:
    """Return one row per JSON file with its ``leaves``, or with a ``problem`` if it is rejected.

    Parsing runs in Python because Spark's JSON functions need to know the nesting depth up front.
    """
    return decode_files(
        filter_by_extension(files, ["json"]),
        lambda content: [(decoders.read_json_leaves(content),)],
        "leaves array<struct<setting string, value_type string, text string>>",
    )


def flatten(documents: DataFrame) -> DataFrame:
    """Return one row per leaf, splitting its name at the last dot. A rejected file gets one row."""
    nonempty_or_rejected = documents.where("problem IS NOT NULL OR size(leaves) > 0")
    leaves = nonempty_or_rejected.selectExpr("path", "inline_outer(leaves)")
    return project(
        derive(leaves, name="substring_index(setting, '.', -1)"),
        "path",
        section="left(setting, length(setting) - length(name) - 1)",
        name="name",
        value_type="coalesce(value_type, 'rejected')",
        text_value="IF(value_type = 'number', NULL, text)",
        number_value="IF(value_type = 'number', try_cast(text AS double), NULL)",
    )


def find_validation_errors(
    documents: DataFrame, template: SettingsTemplate
) -> DataFrame:
    """Return each missing, unexpected, duplicate or mistyped ``setting``, and each rejected file."""
    parsed = documents.where("problem IS NULL")
    setting = F.col("setting")
    expected_names = [name for name, _ in template.settings]
    is_castable = F.coalesce(
        *(
            F.when(setting == name, _is_castable(target_type))
            for name, target_type in template.settings
        )
    )
    leaves = parsed.selectExpr("path", "inline(leaves)")
    actual_and_expected = union_by_name(
        project(leaves, "path", "setting", "value_type", fits=is_castable),
        project(parsed, "path", setting=F.explode(F.lit(expected_names))),
    )
    setting_stats = summarize(
        actual_and_expected,
        ["path", "setting"],
        uses="count(value_type)",
        fits="min(fits)",
    )
    error_labels = F.array(
        F.when(F.col("uses") == 0, "missing"),
        F.when(~setting.isin(expected_names), "unexpected"),
        F.when(F.col("uses") > 1, "duplicate"),
        F.when(~F.col("fits"), "mistyped"),
    )
    setting_errors = project(
        setting_stats, "path", "setting", problem=F.explode(error_labels)
    )
    rejected_files = documents.where("problem IS NOT NULL")
    file_errors = project(rejected_files, "path", setting="''", problem="'rejected'")
    return union_by_name(setting_errors.where("problem IS NOT NULL"), file_errors)


def cast_valid_documents(
    documents: DataFrame, errors: DataFrame, template: SettingsTemplate
) -> DataFrame:
    """Return the valid documents as nested ``settings`` structs, cast to the template's types."""
    valid_documents = documents.where("problem IS NULL").join(
        errors, "path", "left_anti"
    )
    value_exprs = {
        f"value_{index}": F.max(
            F.when(F.col("setting") == name, _cast_leaf_value(target_type))
        )
        for index, (name, target_type) in enumerate(template.settings)
    }
    tree: dict = {}
    for (name, _), column in zip(template.settings, value_exprs):
        *sections, key = name.split(".")
        node = tree
        for section in sections:
            node = node.setdefault(section, {})
        node[key] = column
    pivoted = summarize(
        valid_documents.selectExpr("path", "inline(leaves)"), ["path"], **value_exprs
    )
    return project(pivoted, "path", settings=_build_nested_struct(tree))


def _cast_leaf_value(target_type: str) -> Column:
    """Cast a leaf's value to a template type. Return null if the cast fails or the type is null."""
    source_type = F.col("value_type")
    text = F.col("text")
    number = F.when(source_type == "number", text.try_cast("double"))
    if target_type == "number":
        return number.when(source_type == "string", parse_number(text).cast("double"))
    if target_type == "boolean":
        normalized_text = F.when(source_type != "number", F.lower(clean_text(text)))
        is_true = (number == 1) | normalized_text.isin(*TRUE_STRINGS)
        is_false = (number == 0) | normalized_text.isin(*FALSE_STRINGS)
        return F.when(is_true, True).when(is_false, False)
    return text if target_type == "string" else F.lit(None).cast("string")


def _is_castable(target_type: str) -> Column:
    if target_type == "null":
        return F.lower(clean_text("text")).isin("", "null")
    return (
        F.lit(True)
        if target_type == "string"
        else _cast_leaf_value(target_type).isNotNull()
    )


def _build_nested_struct(tree: dict) -> Column:
    return F.struct(
        *(
            (
                _build_nested_struct(child) if isinstance(child, dict) else F.col(child)
            ).alias(key)
            for key, child in tree.items()
        )
    )
