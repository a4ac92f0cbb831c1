"""File names and the two condition-labelling rules.

A recording is identified by its base name. Its label comes from the upper
cased stem (the base name without its last extension): names starting with
NORMAL or made only of digits are normal; otherwise a name containing one of
the fault tokens is a fault; anything else is normal. The NORMAL test comes
first because NORMAL itself contains OR, and tokens match inside words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fault tokens of the load job's rule.
ETL_FAULT_TOKENS = ("IR", "OR", "BALL", "INNER", "OUTER")
# Fault tokens of the notebook rule, used for the exploratory dataset (a
# bare B counts as a ball fault).
NOTEBOOK_FAULT_TOKENS = ("IR", "OR", "B", "BALL")


def base_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def stem(name: Column) -> Column:
    """A base name without its last '.extension' (a leading dot is kept)."""
    return F.regexp_replace(name, r"(?<=.)\.[^.]*$", "")


def _label(name: Column, tokens: tuple[str, ...]) -> Column:
    u = F.upper(stem(name))
    is_fault = None
    for token in tokens:
        hit = F.instr(u, token) > 0
        is_fault = hit if is_fault is None else (is_fault | hit)
    return (F.when(u.startswith("NORMAL") | u.rlike(r"^[0-9]+$"), F.lit("normal"))
            .when(is_fault, F.lit("fault"))
            .otherwise(F.lit("normal")))


def label_etl(name: Column) -> Column:
    """Condition label of a base name by the load job's rule."""
    return _label(name, ETL_FAULT_TOKENS)


def label_notebook(name: Column) -> Column:
    """Condition label of a base name by the notebook rule."""
    return _label(name, NOTEBOOK_FAULT_TOKENS)
