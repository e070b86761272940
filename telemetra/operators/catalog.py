"""The sensor and unit catalog: formulas, default units and unit conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.functions import formula
from telemetra.operators.joins import sized


class CatalogError(ValueError):
    """The catalog has a bad formula, a unit of a missing sensor, or a sensor without one default."""


def catalog_rows(sensors: DataFrame, units: DataFrame) -> DataFrame:
    """One row per unit with its sensor's name (NULL if missing) and ``formula_ok``."""
    names = sensors.select(F.col("id").alias("id_sensor"), F.col("name").alias("sensor_name"))
    return units.join(names, "id_sensor", "left").select(
        "id",
        "id_sensor",
        "sensor_name",
        F.col("name").alias("unit_name"),
        "initial",
        "precision",
        "isdefault",
        "expression",
        formula.formula_ok(F.col("expression"), catalog_formulas(units)).alias("formula_ok"),
    )


def default_counts(sensors: DataFrame, units: DataFrame) -> DataFrame:
    """Every sensor with ``n_defaults``, its number of default units (0 without units)."""
    defaults = units.groupBy("id_sensor").agg(F.count(F.when(F.col("isdefault"), 1)).alias("n_defaults"))
    return sensors.select(F.col("id").alias("id_sensor"), "name").join(defaults, "id_sensor", "left").select(
        "id_sensor", "name", F.coalesce("n_defaults", F.lit(0)).cast("bigint").alias("n_defaults")
    )


def unit_default_check(sensors: DataFrame, units: DataFrame) -> DataFrame:
    """Sensors that do not have exactly one default unit."""
    return default_counts(sensors, units).filter(F.col("n_defaults") != 1)


def catalog_problems(sensors: DataFrame, units: DataFrame) -> dict[str, int]:
    """Counts of bad formulas, units of missing sensors and sensors without exactly one default."""
    rows = catalog_rows(sensors, units)
    counts = rows.agg(
        F.count(F.when(~F.col("formula_ok"), 1)).alias("bad_formula"),
        F.count(F.when(F.col("sensor_name").isNull(), 1)).alias("missing_sensor"),
    ).first()
    return {
        "bad_formula": counts["bad_formula"],
        "missing_sensor": counts["missing_sensor"],
        "default_count": unit_default_check(sensors, units).count(),
    }


def catalog_formulas(units: DataFrame) -> list[str]:
    """Distinct formulas of the unit catalog, a hand-kept table that does not grow with the deliveries."""
    return sorted(r.expression for r in units.filter(F.col("expression").isNotNull()).select("expression").distinct().collect())


def catalog_precisions(units: DataFrame) -> list[int]:
    return sorted(r.precision for r in units.filter(F.col("precision").isNotNull()).select("precision").distinct().collect())


def round_half_away(value: F.Column, precision: F.Column, precisions: list[int]) -> F.Column:
    """``value`` rounded half away from zero to ``precision`` decimals; unrounded when NULL."""
    rounded = None
    for p in precisions:
        branch = F.round(value, p)
        rounded = F.when(precision == F.lit(p), branch) if rounded is None else rounded.when(precision == F.lit(p), branch)
    return value if rounded is None else rounded.otherwise(value)


def convert_units(daily: DataFrame, channels: DataFrame, units: DataFrame) -> DataFrame:
    """Each daily mean in every unit of its channel's sensor.

    ``daily`` carries the key columns and ``value`` in the sensor's default
    unit.  Formulas are evaluated on the JVM (one ``when`` branch per distinct
    catalog formula), then rounded to the unit's precision.
    """
    keys = [c for c in daily.columns if c != "value"]
    formulas = catalog_formulas(units)
    precisions = catalog_precisions(units)
    sensor_of = channels.select(F.col("id").alias("id_thingsensor"), "id_sensor")
    unit_rows = units.select("id_sensor", F.col("name").alias("unit_name"), "expression", "precision")
    joined = daily.withColumnRenamed("value", "pv").join(sized(sensor_of), "id_thingsensor").join(
        sized(unit_rows), "id_sensor"
    )
    converted = formula.evaluate(F.col("expression"), formulas, pv="pv")
    return joined.select(*keys, "unit_name", round_half_away(converted, F.col("precision"), precisions).alias("value"))
