"""Sensor readings -> daily per-subject panel.

The roll-up is one conditional aggregate: every variable's daily mean, sample std or total is
computed in the same hash aggregate. Readings are shuffled once, by subject and day: that
brings repeats together and already holds all readings of a panel row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.parse import parse_number
from quarry.operators.parts import dealt

MEAN_STD = "mean_std"
SUM = "sum"

# Column order of the daily panel for the study's declared variables: the mood target, the
# two self-reported circumplex scores, the sensed totals, then the app categories.
PANEL_VARIABLE_ORDER = (
    "mood", "circumplex.arousal", "circumplex.valence", "activity", "screen", "call", "sms",
    "appCat.builtin", "appCat.communication", "appCat.entertainment", "appCat.finance",
    "appCat.game", "appCat.office", "appCat.other", "appCat.social", "appCat.travel",
    "appCat.unknown", "appCat.utilities", "appCat.weather",
)


def panel_name(name: str) -> str:
    """Panel column name for a variable or column: dots become underscores."""
    return name.replace(".", "_")


@dataclass(frozen=True)
class VariableSpec:
    variable: str
    lower: float | None
    upper: float | None
    daily_aggregate: str
    log_transform: bool
    description: str | None = None

    @property
    def base(self) -> str:
        return panel_name(self.variable)

    @property
    def columns(self) -> list[str]:
        if self.daily_aggregate == MEAN_STD:
            return [f"{self.base}_avg", f"{self.base}_std"]
        return [self.base]


@dataclass(frozen=True)
class PanelSpec:
    """Which variables to roll up, how, and which one defines a panel day."""

    variables: tuple[VariableSpec, ...]
    target: str = "mood"

    @property
    def names(self) -> list[str]:
        return [v.variable for v in self.variables]

    @property
    def measures(self) -> list[str]:
        return [c for v in self.variables for c in v.columns]

    @property
    def target_column(self) -> str:
        spec = self.get(self.target)
        return spec.columns[0]

    @property
    def log_columns(self) -> list[str]:
        return [v.base for v in self.variables if v.daily_aggregate == SUM and v.log_transform]

    def get(self, variable: str) -> VariableSpec:
        for v in self.variables:
            if v.variable == variable:
                return v
        raise KeyError(variable)

    def variable_of_column(self, column: str) -> VariableSpec | None:
        for v in self.variables:
            if column in v.columns:
                return v
        return None


def spec_from_domains(domains: DataFrame, target: str = "mood") -> PanelSpec:
    """Build the panel spec from the ``variable_domains`` configuration table."""
    rows = domains.collect()  # one row per variable, each of which becomes panel columns
    variables = tuple(
        VariableSpec(r["variable"], r["lower"], r["upper"], r["daily_aggregate"],
                     bool(r["log_transform"]), r["description"])
        for r in rows)
    # the table's row order carries no meaning: order by the declared panel order, other
    # variables after it by name
    rank = {name: i for i, name in enumerate(PANEL_VARIABLE_ORDER)}
    variables = tuple(sorted(variables, key=lambda v: (rank.get(v.variable, len(rank)), v.variable)))
    for v in variables:
        if v.daily_aggregate not in (MEAN_STD, SUM):
            raise ValueError(f"unknown daily aggregate {v.daily_aggregate!r} for {v.variable}")
    return PanelSpec(variables, target)


def parse_readings(raw: DataFrame) -> DataFrame:
    """Readings whose value parses, with the calendar date; nothing is capped or dropped
    as a repeat. Variable names are kept exactly as written."""
    return (raw
            .select("row_no", "id", "time", F.to_date("time").alias("date"), "variable",
                    parse_number("value").alias("value"))
            .filter(F.col("value").isNotNull()))


def quarantine_readings(raw: DataFrame) -> DataFrame:
    """Readings whose value does not parse, with the raw text and a reason."""
    return (raw
            .filter(parse_number("value").isNull())
            .select("row_no", "id", "time", "variable", F.col("value").alias("raw_value"),
                    F.lit("unparseable").alias("reason")))


def cap_value(spec: PanelSpec, variable: str = "variable", value: str = "value") -> Column:
    """The value capped at its variable's declared upper bound.

    Lower bounds are not applied; variables without a bound and null values pass unchanged
    (``least`` would turn a null into the cap).
    """
    pairs = [x for v in spec.variables if v.upper is not None for x in (F.lit(v.variable), F.lit(float(v.upper)))]
    if not pairs:
        return F.col(value)
    upper = F.element_at(F.create_map(*pairs), F.col(variable))
    return F.when(F.col(value) > upper, upper).otherwise(F.col(value))


def declared_readings(readings: DataFrame, spec: PanelSpec) -> DataFrame:
    """Parsed readings of declared variables (exact spelling), repeats counted once, capped."""
    return (readings
            .filter(F.col("variable").isin(spec.names))
            .select("id", "date", "time", "variable", "value")
            .transform(dealt, "id", "date")
            .dropDuplicates(["id", "date", "time", "variable", "value"])
            .withColumn("value", cap_value(spec)))


def daily_aggregates(spec: PanelSpec) -> list[Column]:
    """One conditional aggregate per panel measure."""
    out = []
    for v in spec.variables:
        x = F.when(F.col("variable") == v.variable, F.col("value"))
        if v.daily_aggregate == MEAN_STD:
            out += [F.avg(x).alias(f"{v.base}_avg"), F.stddev_samp(x).alias(f"{v.base}_std")]
        else:
            out.append(F.sum(x).alias(v.base))
    return out


def daily_rollup(readings: DataFrame, spec: PanelSpec) -> DataFrame:
    """Every (id, date) with a usable declared reading, one column per measure, before the
    target filter and the log transform. Readings are added up in a fixed order, so the same
    readings give the same panel to the last digit."""
    ordered = declared_readings(readings, spec).sortWithinPartitions("id", "date", "variable", "time", "value")
    return ordered.groupBy("id", "date").agg(*daily_aggregates(spec))


def log_transform(df: DataFrame, columns: list[str]) -> DataFrame:
    """``ln(1 + x)`` on the given columns that exist; null where x <= -1."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: F.log1p(F.col(c)) for c in present})


def daily_panel(readings: DataFrame, spec: PanelSpec, log: bool = True) -> DataFrame:
    """The capped daily panel: rows with the target present, logged totals when ``log``."""
    panel = daily_rollup(readings, spec).filter(F.col(spec.target_column).isNotNull())
    if log:
        panel = log_transform(panel, spec.log_columns)
    return panel.select("id", "date", *spec.measures)


def drop_audit(rollup: DataFrame, required: str) -> DataFrame:
    """Rows before and after dropping those where ``required`` is null, in one pass."""
    return (rollup
            .agg(F.count(F.lit(1)).alias("rows_before"),
                 F.count(F.col(required)).alias("rows_after"))
            .withColumn("rows_dropped", F.col("rows_before") - F.col("rows_after")))


def column_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """Mean and sample std of each column's non-null values, as rows ``(column, mean, std)``.

    One aggregate computes all of them; the result is reshaped with ``stack``.
    """
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"m{len(aggs)}"), F.stddev_samp(c).alias(f"m{len(aggs) + 1}")]
    wide = df.agg(*aggs)
    stack_args = ", ".join(f"'{c}', m{2 * i}, m{2 * i + 1}" for i, c in enumerate(columns))
    return wide.selectExpr(f"stack({len(columns)}, {stack_args}) as (column, mean, std)")
