"""The job configuration as a small immutable object.

Keyword lists and bank layouts are configuration, not data: they do not
grow with the ledger.  They are collected once and
turned into literal expressions, so keyword tests compile into generated
code instead of joins.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from passbook.sources.settings import keyword_rules, load_bank_layouts
from passbook.sources.tables import read_table

@dataclass(frozen=True)
class Settings:
    """Keyword lists by setting name, and the banks' header aliases."""

    lists: dict[str, tuple[str, ...]] = field(default_factory=dict)
    layouts: tuple[tuple[str, str, str, str], ...] = ()

    def keywords(self, name: str) -> tuple[str, ...]:
        return self.lists.get(name, ())

    @property
    def banks(self) -> tuple[str, ...]:
        return self.keywords("MY_BANKS")

    @property
    def date_formats(self) -> tuple[str, ...]:
        return self.keywords("DATE_FORMAT")

    @property
    def layout_banks(self) -> tuple[str, ...]:
        return tuple(sorted({row[0] for row in self.layouts}))

    @classmethod
    def from_tables(cls, app_settings: DataFrame, bank_layouts: DataFrame | None = None) -> "Settings":
        rules = keyword_rules(app_settings).orderBy("setting", "position").collect()
        lists: dict[str, list[str]] = {}
        for r in rules:
            lists.setdefault(r["setting"], []).append(r["keyword"])
        layouts: tuple = ()
        if bank_layouts is not None:
            layouts = tuple(
                (r["bank_key"], r["field"], r["alias"], r["alias_lower"])
                for r in load_bank_layouts(bank_layouts).orderBy("bank_key", "field", "alias").collect()
            )
        return cls({k: tuple(v) for k, v in lists.items()}, layouts)

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str, with_layouts: bool = False) -> "Settings":
        layouts = read_table(spark, base_dir, "bank_layouts") if with_layouts else None
        return cls.from_tables(read_table(spark, base_dir, "app_settings"), layouts)
