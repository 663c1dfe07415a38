"""Array and map literals, serialized as JSON so they reach the JVM in one call instead of one per element."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def string_array_literal(values: Iterable[str]) -> Column:
    return from_json(lit(json.dumps(list(values))), "array<string>")


def string_map_literal(entries: Mapping[str, str]) -> Column:
    return from_json(lit(json.dumps(dict(entries))), "map<string,string>")
