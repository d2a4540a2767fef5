"""Column roles: how each raw statement column is cleaned and featurised.

The roles come from a small metadata table with one row per statement column.
It is read once on the driver; its size is bounded by the width of the
statement table and checked before it is collected.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

MAX_METADATA_ROWS = 10_000

ROLE_KEY = "key"
ROLE_DATE = "date"
ROLE_CATEGORICAL = "categorical"
ROLE_BINARY = "binary"
ROLE_DROP = "drop"
ROLE_HUNDREDTHS = "hundredths"
ROLE_SPEND_LEVEL = "spend_level"
ROLE_ORDINAL = "ordinal"
ROLE_NUMERIC = "numeric"


@dataclass(frozen=True)
class ColumnRole:
    name: str
    role: str
    levels_per_unit: int | None = None
    level_offset: float | None = None
    anchors: tuple[float, ...] | None = None


@dataclass(frozen=True)
class ColumnRoles:
    roles: tuple[ColumnRole, ...]
    _by_name: dict = field(default_factory=dict, compare=False, repr=False)

    def __post_init__(self):
        self._by_name.update({r.name: r for r in self.roles})

    def names(self, *roles: str) -> list[str]:
        """Column names with any of ``roles``, in table order."""
        return [r.name for r in self.roles if r.role in roles]

    def get(self, name: str) -> ColumnRole:
        return self._by_name[name]

    def __contains__(self, name: str) -> bool:
        return name in self._by_name

    @property
    def numeric(self) -> list[str]:
        return self.names(ROLE_NUMERIC)

    @property
    def categorical(self) -> list[str]:
        return self.names(ROLE_CATEGORICAL)


def collect_bounded(df: DataFrame, limit: int = MAX_METADATA_ROWS) -> list:
    """Collect a metadata table after checking that it is no larger than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"metadata table has more than {limit} rows; refusing to collect it")
    return rows


def load_roles(column_roles: DataFrame) -> ColumnRoles:
    rows = collect_bounded(
        column_roles.select("column_name", "role", "levels_per_unit", "level_offset", "anchors")
    )
    return ColumnRoles(
        tuple(
            ColumnRole(
                name=r["column_name"],
                role=r["role"],
                levels_per_unit=r["levels_per_unit"],
                level_offset=r["level_offset"],
                anchors=tuple(sorted(r["anchors"])) if r["anchors"] is not None else None,
            )
            for r in rows
        )
    )


def load_codes(category_codes: DataFrame) -> dict[str, dict[str, int]]:
    """``{column: {raw_value: code}}`` from the category code table."""
    codes: dict[str, dict[str, int]] = {}
    for r in collect_bounded(category_codes.select("column_name", "raw_value", "code").distinct()):
        codes.setdefault(r["column_name"], {})[r["raw_value"]] = int(r["code"])
    return codes
