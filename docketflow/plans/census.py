"""Census jobs: wide estimates, the thirteen indicators and areal interpolation onto
non-census layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.operators import census as ops
from docketflow.operators import geometry as geo
from docketflow.session import cut_lineage
from docketflow.sources.tables import read_table

# Weights below this share are slivers from touching borders and are left out.
MIN_WEIGHT = 1e-9


def _estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "census_estimates")


def survey_estimates_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per area and year, one column per survey variable."""
    return ops.survey_estimates_wide(_estimates(spark, data_dir))


SURVEY_ESTIMATES_WIDE_SQL = "SELECT level, id, year, " + ", ".join(
    f"max(CASE WHEN variable = '{v}' AND estimate >= 0 THEN estimate END) AS {v}" for v in ops.SURVEY_VARIABLES
) + " FROM census_estimates GROUP BY level, id, year"


def demographic_rates(spark: SparkSession, data_dir: str, year: int = ops.SURVEY_YEAR) -> DataFrame:
    """The thirteen published indicators for tract, ZIP, place and county areas."""
    wide = ops.survey_estimates_wide(_estimates(spark, data_dir).filter(
        F.col("level").isin(*ops.CENSUS_LEVELS) & (F.col("year") == year)))
    return ops.demographic_rates(wide)


DEMOGRAPHIC_RATES_SQL = f"""
WITH w AS (SELECT * FROM ({SURVEY_ESTIMATES_WIDE_SQL}) WHERE level IN ('tract', 'zip', 'place', 'county') AND year = 2022)
SELECT level, id, tot_pop AS pop, pop_bp / NULLIF(tot_pop, 0) AS pvr, bp_u18 / NULLIF(pop_u18, 0) AS cpr,
  rohh / NULLIF(thh, 0) AS prh, rohh AS rhh, med_rent AS mgr, med_val AS mpv, med_inc AS mhi,
  (rcb1 + rcb2 + rcb3 + rcb4 + rcb5) / NULLIF(rohh, 0) AS rb, as_pop / NULLIF(tot_pop, 0) AS pca,
  bl_pop / NULLIF(tot_pop, 0) AS pcb, wh_pop / NULLIF(tot_pop, 0) AS pcw, his_pop / NULLIF(tot_pop, 0) AS pch
FROM w
"""


def tract_weights(boundaries: DataFrame, target_layer: str | list[str], vintage: int = 2020) -> DataFrame:
    """(tract_id, target_id, weight): share of each 2020 tract's area inside each target
    area.  Polygons with self-crossing rings are left out, as are slivers.

    With a list of target layers all crosswalks are computed in one pass and a
    ``target_layer`` column tells them apart.
    """
    layers = [target_layer] if isinstance(target_layer, str) else list(target_layer)
    b = boundaries.filter((F.col("vintage") == vintage) & F.col("layer").isin("tract", *layers))
    crossing = geo.ring_checks(b, ["layer", "id"]).filter(F.col("self_crossing")).select("layer", "id")
    # the checked layer is small and feeds several joins: compute it once
    b = cut_lineage(b.join(crossing, ["layer", "id"], "left_anti"))
    t = b.filter(F.col("layer") == "tract").select(F.col("id").alias("tract_id"), "geometry")
    g = b.filter(F.col("layer").isin(*layers)).select(
        F.concat_ws("\u0001", "layer", "id").alias("_tk"), "geometry")
    inter = geo.intersection_areas(t, "tract_id", g, "_tk")
    area = geo.polygon_areas(t, ["tract_id"])
    w = inter.join(area, "tract_id").select(
        "tract_id", F.substring_index("_tk", "\u0001", 1).alias("target_layer"),
        F.substring_index("_tk", "\u0001", -1).alias("target_id"),
        (F.col("area") / F.col("area_m2")).alias("weight"))
    w = w.filter(F.col("weight") >= MIN_WEIGHT)
    return w.drop("target_layer") if isinstance(target_layer, str) else w


def overlay_weights(spark: SparkSession, data_dir: str, target: str = "council") -> DataFrame:
    """Crosswalk from 2020 tracts to a target layer by share of tract area."""
    return tract_weights(read_table(spark, data_dir, "boundaries"), target)


def _tract_wide(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    est = _estimates(spark, data_dir).filter((F.col("level") == "tract") & (F.col("year") == year))
    return ops.survey_estimates_wide(est).drop("level", "year")


def interpolate_counts(spark: SparkSession, data_dir: str, target: str = "council",
                       year: int = ops.SURVEY_YEAR) -> DataFrame:
    """Indicators for a non-census layer from area-weighted tract pieces."""
    w = tract_weights(read_table(spark, data_dir, "boundaries"), target)
    return ops.interpolate(w, _tract_wide(spark, data_dir, year), compat=True)


def interpolate_medians(spark: SparkSession, data_dir: str, target: str = "council",
                        year: int = ops.SURVEY_YEAR) -> DataFrame:
    """Median rent, home value and income of a non-census area: the plain mean over its
    tract pieces."""
    w = tract_weights(read_table(spark, data_dir, "boundaries"), target)
    return ops.interpolate_medians(w, _tract_wide(spark, data_dir, year))
