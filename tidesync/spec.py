"""Column roles of a keyed table.

A ``TableSpec`` says which columns form the key and how every other column
behaves when a change is applied:

* ordinary columns are compared and assigned;
* ``preserved`` (audit) columns are compared, written on insert and kept on
  update;
* ``computed`` columns are never compared or copied, they are derived again
  from the resulting row;
* the ``identity`` column is generated on insert and never compared or
  assigned;
* ``ignored`` columns are left out of the change test but still assigned;
* ``collations`` gives single columns their own comparison rule (such as
  ``"collated"``: case and trailing spaces do not count);
* ``not_null`` lists required columns for :func:`tidesync.operators.columns.check_spec`.

The lists are derived from the schemas of the two sides on every call, so a
schema change needs no regeneration step.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame


@dataclass(frozen=True)
class TableSpec:
    keys: tuple[str, ...]
    identity: str | None = None
    computed: Mapping[str, Column | Callable[[], Column]] = field(default_factory=dict)
    defaults: Mapping[str, Column] = field(default_factory=dict)
    not_null: tuple[str, ...] = ()
    preserved: tuple[str, ...] = ("created", "modified")
    ignored: tuple[str, ...] = ()
    collations: Mapping[str, str] = field(default_factory=dict)
    null_safe_keys: bool = False

    def __post_init__(self) -> None:
        keys = (self.keys,) if isinstance(self.keys, str) else tuple(self.keys)
        if not keys:
            raise ValueError("a keyed table needs at least one key column")
        object.__setattr__(self, "keys", keys)
        for name in ("not_null", "preserved", "ignored"):
            value = getattr(self, name)
            object.__setattr__(self, name, (value,) if isinstance(value, str) else tuple(value))

    def computed_columns(self) -> dict[str, Column]:
        """Computed columns as expressions; a rule may be given as a
        zero-argument callable so specs can be declared before a session exists."""
        return {c: (e() if callable(e) and not isinstance(e, Column) else e) for c, e in self.computed.items()}

    # -- derived column lists -------------------------------------------------

    def non_key(self, columns: Sequence[str]) -> list[str]:
        return [c for c in columns if c not in self.keys]

    def compared(self, target_cols: Sequence[str], source_cols: Sequence[str]) -> list[str]:
        """Columns in the change test: present on both sides, in target order."""
        source = set(source_cols)
        return [
            c
            for c in self.non_key(target_cols)
            if c in source
            and c != self.identity
            and c not in self.computed
            and c not in self.ignored
        ]

    def assigned(self, target_cols: Sequence[str], source_cols: Sequence[str]) -> list[str]:
        """Columns an update copies from the source row."""
        source = set(source_cols)
        return [
            c
            for c in self.non_key(target_cols)
            if c in source
            and c != self.identity
            and c not in self.computed
            and c not in self.preserved
        ]

    def insertable(self, target_cols: Sequence[str]) -> list[str]:
        """Columns an insert supplies (identity and computed ones are generated)."""
        return [c for c in target_cols if c != self.identity and c not in self.computed]

    def check_against(self, df: DataFrame) -> None:
        missing = [k for k in self.keys if k not in df.columns]
        if missing:
            raise ValueError(f"key columns {missing} are not in the table")
