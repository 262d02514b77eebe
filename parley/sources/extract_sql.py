"""Extraction by caller-supplied SQL, with failures told apart."""

from __future__ import annotations

from importlib import resources

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession

from parley.runtime import materialize

# Error classes of a query naming a table, view, column or function that
# does not exist.
MISSING_OBJECT_CLASSES = (
    "TABLE_OR_VIEW_NOT_FOUND",
    "UNRESOLVED_COLUMN",
    "UNRESOLVED_ROUTINE",
    "UNRESOLVED_FIELD",
    "SCHEMA_NOT_FOUND",
    "PATH_NOT_FOUND",
)


class ExtractError(RuntimeError):
    """Extraction SQL failed for a reason other than syntax or a missing object."""


class ExtractSyntaxError(ExtractError):
    """Extraction SQL could not be parsed."""


class ExtractMissingObject(ExtractError):
    """Extraction SQL names a table, column or function that does not exist."""


def builtin_extraction_sql() -> str:
    """The built-in extraction: transcripts of one line's dialogs started at
    or after ``:cutoff``, dialogs without any phrase with text dropped."""
    return resources.files("parley.sources").joinpath("recent_transcripts.sql").read_text(encoding="utf-8")


def custom_sql_extract(spark: SparkSession, sql: str | None = None, args: dict | None = None,
                       run: bool = False) -> DataFrame:
    """Run extraction SQL with named parameters bound, never pasted.

    Without ``sql`` the built-in query runs; it reads the tables ``dialogs``
    and ``phrases`` and takes ``split`` and ``cutoff``. Analysis errors are
    raised as ``ExtractSyntaxError``, ``ExtractMissingObject`` or
    ``ExtractError``; the rows are whatever the SQL returns. With ``run`` they
    are computed and kept at once, so that failures while the query runs, such
    as a division by zero, are raised as ``ExtractError`` too.
    """
    text = sql if sql is not None else builtin_extraction_sql()
    try:
        rows = spark.sql(text, args=args or {})
        return materialize(rows) if run else rows
    except ParseException as exc:
        raise ExtractSyntaxError(f"extraction SQL does not parse: {exc}") from exc
    except AnalysisException as exc:
        cls = exc.getCondition() or ""
        if cls.split(".")[0] in MISSING_OBJECT_CLASSES:
            raise ExtractMissingObject(f"extraction SQL names a missing object: {exc}") from exc
        raise ExtractError(f"extraction SQL failed: {exc}") from exc
    except Exception as exc:
        raise ExtractError(f"extraction SQL failed: {exc}") from exc
