"""Display labels and name normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def display_text(text: Column) -> Column:
    """Every space (U+0020 only) replaced by an underscore; tabs, case and Unicode kept."""
    return F.replace(text, F.lit(" "), F.lit("_"))


def company_label(name: Column) -> Column:
    """A company's display label: its name with underscores for spaces; null stays null."""
    return display_text(name)


def person_label(person_id: Column, title: Column) -> Column:
    """A person's display label ``<person_id>:<title>``; a null title counts as empty."""
    return F.concat(person_id.cast("string"), F.lit(":"), display_text(F.coalesce(title, F.lit(""))))


def normalised_name(name: Column) -> Column:
    """Trimmed, lower-cased, every run of white space collapsed to one space."""
    trimmed = F.regexp_replace(name, r"^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"\s+", " "))
