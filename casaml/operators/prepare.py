"""Declarative table preparation: fill, derive, drop and recode in one projection.

A :class:`FeatureSpec` holds everything that turns a raw table into model input. It is plain data
(JSON round-trips), so it can be saved beside a fitted model and training and scoring can never
drift apart.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casaml.functions import scalar


@dataclass(frozen=True)
class FeatureSpec:
    key: str
    label: str | None
    zero_fill: tuple[str, ...] = ()
    # Each derivation is (kind, output name, *arguments); see ``derivation_column``.
    derivations: tuple[tuple, ...] = ()
    drop: tuple[str, ...] = ()
    recodes: dict[str, dict[str, int]] = field(default_factory=dict)
    also_categorical: tuple[str, ...] = ()
    never_features: tuple[str, ...] = ()

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "FeatureSpec":
        raw = json.loads(text)
        raw["zero_fill"] = tuple(raw["zero_fill"])
        raw["derivations"] = tuple(tuple(d) for d in raw["derivations"])
        raw["drop"] = tuple(raw["drop"])
        raw["also_categorical"] = tuple(raw["also_categorical"])
        raw["never_features"] = tuple(raw["never_features"])
        return FeatureSpec(**raw)


def derivation_column(kind: str, *args) -> Column:
    """Build one derived column from its declarative form."""
    if kind == "weighted_sum":
        return scalar.weighted_sum(args[0])
    if kind == "total":
        return scalar.column_total(args[0])
    if kind == "difference":
        return scalar.year_difference(args[0], args[1])
    if kind == "equals_literal":
        return scalar.indicator(F.col(args[0]) == F.lit(args[1]))
    if kind == "equals":
        return scalar.indicator(F.col(args[0]) == F.col(args[1]))
    if kind == "differs":
        return scalar.indicator(F.col(args[0]) != F.col(args[1]))
    raise ValueError(f"unknown derivation {kind!r}")


def fill_constant(df: DataFrame, cols, value=0) -> DataFrame:
    """Replace NULL by ``value`` in the listed columns (present ones only)."""
    present = [c for c in cols if c in df.columns]
    return df.na.fill(value, subset=present) if present else df


def derive(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Append the derived columns, in spec order."""
    return df.withColumns({d[1]: derivation_column(d[0], *d[2:]) for d in spec.derivations})


def recode(df: DataFrame, recodes: dict[str, dict[str, int]]) -> DataFrame:
    """Recode columns in place (position kept) to integer codes."""
    return df.withColumns({c: scalar.ordinal_code(F.col(c), m) for c, m in recodes.items() if c in df.columns})


def prepare(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Fill, derive, drop and recode, in that order. Works for labelled and unlabelled rows.

    Catalyst collapses the steps into one projection over the scan, so preparation adds no pass
    over the data and column pruning still reaches the files.
    """
    out = fill_constant(df, spec.zero_fill, 0)
    out = derive(out, spec)
    out = out.drop(*spec.drop)
    return recode(out, spec.recodes)
