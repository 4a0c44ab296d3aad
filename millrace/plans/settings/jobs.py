"""Job that validates and publishes settings documents."""

from pyspark.sql import DataFrame

from millrace.plans.settings import documents
from millrace.plans.settings.documents import SettingsTemplate
from millrace.sources.publication import publishing
from millrace.sources.tables import Tables
from millrace.workspace import materialize


def validate_settings(
    tables: Tables, output_dir: str, parameters: SettingsTemplate = SettingsTemplate()
) -> DataFrame:
    """Publish valid documents cast to the template's types, and return the validation errors."""
    with publishing(tables.spark, output_dir, parameters) as writer:
        parsed = materialize(documents.read_documents(tables.inbox("settings")))
        errors = materialize(documents.find_validation_errors(parsed, parameters))
        writer.csv("problems", errors)
        writer.json(
            "valid_documents",
            documents.cast_valid_documents(parsed, errors, parameters),
        )
    return errors
