"""The small configuration tables: regimes and model specifications.

Both are dimension tables of a handful of rows that do not grow with the
data. They are read once on the driver, behind a hard row limit, and turned
into column expressions: a regime becomes a date-range predicate and a
specification becomes one projection of the modelling frame. Catalyst then
folds them into the plan like any literal, with no join at all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.sources.tables import read_table

@dataclass(frozen=True)
class Regime:
    regime_id: int
    economy_id: int | None
    label: str
    kind: str
    start_date: object
    end_date: object

    def applies(self) -> Column:
        """True for rows of economies the regime covers (all when economy_id is NULL)."""
        if self.economy_id is None:
            return F.lit(True)
        return F.col("economy_id") == F.lit(self.economy_id)

    def contains(self, date_col: str = "date") -> Column:
        """True when the row's economy is covered and its date lies in the range, ends included."""
        d = F.col(date_col)
        return self.applies() & (d >= F.lit(self.start_date)) & (d <= F.lit(self.end_date))

    def flag(self, date_col: str = "date") -> Column:
        """0/1 dummy of the regime; 0 for economies it does not cover."""
        return F.when(self.contains(date_col), F.lit(1)).otherwise(F.lit(0))


@dataclass(frozen=True)
class ModelSpec:
    spec_id: int
    name: str
    response: str
    regressors: tuple[str, ...]
    errors: str
    hac_lags: int | None
    differenced: bool
    exclude_regime_id: int | None
    shock_regime_id: int | None

    @property
    def terms(self) -> tuple[str, ...]:
        return ("const", *self.regressors)


def load_regimes(spark: SparkSession, tables_dir: str) -> dict[int, Regime]:
    rows = read_table(spark, tables_dir, "regimes").collect()
    out = {}
    for r in rows:
        out[int(r["regime_id"])] = Regime(
            int(r["regime_id"]),
            None if r["economy_id"] is None else int(r["economy_id"]),
            r["label"],
            r["kind"],
            r["start_date"],
            r["end_date"],
        )
    return out


def load_specs(spark: SparkSession, tables_dir: str) -> dict[int, ModelSpec]:
    rows = read_table(spark, tables_dir, "model_specs").collect()
    out = {}
    for r in rows:
        out[int(r["spec_id"])] = ModelSpec(
            int(r["spec_id"]),
            r["name"],
            r["response"],
            tuple(r["regressors"] or ()),
            r["errors"],
            None if r["hac_lags"] is None else int(r["hac_lags"]),
            bool(r["differenced"]),
            None if r["exclude_regime_id"] is None else int(r["exclude_regime_id"]),
            None if r["shock_regime_id"] is None else int(r["shock_regime_id"]),
        )
    return dict(sorted(out.items()))
