"""Encoding and replacement of categorical values. Strings are always matched exactly."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditgrove.schema import CLASS_CODES, UNKNOWN


def lookup(key: Column, mapping: Mapping, default: object = None) -> Column:
    """Look up a key in a small map literal, returning ``default`` for null or unmapped keys."""
    if not mapping:
        return F.lit(default)
    lookup_map = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.coalesce(F.try_element_at(lookup_map, key), F.lit(default))


def class_code(name: Column) -> Column:
    """Map a class name to its code, defaulting to ``UNKNOWN``."""
    return lookup(name, CLASS_CODES, UNKNOWN)


def class_name(code: Column) -> Column:
    """Map a class code to its name, or null for the unknown class."""
    return lookup(code, {class_id: name for name, class_id in CLASS_CODES.items()})


def replace_where(value: Column, condition: Column, replacement: object) -> Column:
    """Replace ``value`` where ``condition`` is true. A null condition or replacement leaves it unchanged."""
    return F.coalesce(F.when(condition, replacement), value)
