"""Census estimates: wide tables, the published indicators and areal interpolation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketflow.functions.numbers import positive_or_null, ratio

# Survey variables, in published column order.
SURVEY_VARIABLES = ["tot_pop", "pop_u18", "med_inc", "med_rent", "his_pop", "wh_pop", "bl_pop",
                    "as_pop", "rohh", "thh", "pop_bp", "bp_u18", "med_val",
                    "rcb1", "rcb2", "rcb3", "rcb4", "rcb5"]
# Census area levels with published indicators.
CENSUS_LEVELS = ["tract", "zip", "place", "county"]
INDICATORS = ["pop", "pvr", "cpr", "prh", "rhh", "mgr", "mpv", "mhi", "rb", "pca", "pcb", "pcw", "pch"]
# Year of the survey estimates used for the map layers.
SURVEY_YEAR = 2022


def survey_estimates_wide(estimates: DataFrame, variables: list[str] | None = None) -> DataFrame:
    """One row per (level, id, year), one column per variable.  Negative codes and NULL
    are missing; rows loaded twice agree, so any copy serves."""
    variables = variables or SURVEY_VARIABLES
    return (estimates.groupBy("level", "id", "year")
                     .pivot("variable", variables)
                     .agg(F.max(positive_or_null(F.col("estimate")))))


def demographic_rates(wide: DataFrame) -> DataFrame:
    """The thirteen indicators from one area's own estimates; any missing input or a
    zero denominator gives NULL."""
    c = F.col
    rcb = c("rcb1") + c("rcb2") + c("rcb3") + c("rcb4") + c("rcb5")
    return wide.select(
        "level", "id",
        c("tot_pop").alias("pop"), ratio(c("pop_bp"), c("tot_pop")).alias("pvr"),
        ratio(c("bp_u18"), c("pop_u18")).alias("cpr"), ratio(c("rohh"), c("thh")).alias("prh"),
        c("rohh").alias("rhh"), c("med_rent").alias("mgr"), c("med_val").alias("mpv"),
        c("med_inc").alias("mhi"), ratio(rcb, c("rohh")).alias("rb"),
        ratio(c("as_pop"), c("tot_pop")).alias("pca"), ratio(c("bl_pop"), c("tot_pop")).alias("pcb"),
        ratio(c("wh_pop"), c("tot_pop")).alias("pcw"), ratio(c("his_pop"), c("tot_pop")).alias("pch"))


def _weighted_sum(x: str) -> Column:
    """Sum over pieces of weight * x rounded half-to-even to 4 places, exact in decimal;
    NULL when any piece lacks x."""
    piece = F.bround(F.col("weight") * F.col(x), 4).cast("decimal(38,4)")
    return F.when(F.count(F.col(x)) == F.count(F.lit(1)), F.sum(piece)).cast("double")


def _mean(x: str) -> Column:
    """Mean over exact decimals, independent of the order of addition."""
    return F.avg(F.col(x).cast("decimal(38,6)")).cast("double")


def _plain_sum(x: str) -> Column:
    return F.when(F.count(F.col(x)) == F.count(F.lit(1)), F.sum(F.col(x)))


def interpolate(weights: DataFrame, tract_wide: DataFrame, compat: bool = True,
                target: list[str] | None = None) -> DataFrame:
    """Carry tract estimates onto target areas by area share.

    ``weights`` holds (tract_id, target_id, weight) pieces of positive area.  A piece
    whose tract has no estimates counts as missing, so sums over it are NULL.  Counts are
    weighted sums of pieces; rates are formed from the summed pieces; medians are the
    plain mean of the overlapping tracts' medians.  With ``compat`` the rent burden and
    Asian share follow the published layers (Asian population over 100, and an
    unweighted Asian count); otherwise they use the weighted burden and Asian counts.
    """
    target = target or ["target_id"]
    pieces = weights.join(tract_wide.withColumnRenamed("id", "tract_id"), "tract_id", "left")
    sums = pieces.groupBy(*target).agg(
        _weighted_sum("tot_pop").alias("s_pop"), _weighted_sum("rohh").alias("s_rohh"),
        _weighted_sum("pop_bp").alias("s_pop_bp"), _weighted_sum("bp_u18").alias("s_bp_u18"),
        _weighted_sum("pop_u18").alias("s_pop_u18"), _weighted_sum("thh").alias("s_thh"),
        _weighted_sum("bl_pop").alias("s_bl"), _weighted_sum("wh_pop").alias("s_wh"),
        _weighted_sum("his_pop").alias("s_his"), _weighted_sum("as_pop").alias("s_as"),
        _plain_sum("as_pop").alias("p_as"),
        _weighted_sum("rcb1").alias("s_rcb1"),
        _weighted_sum("rcb2").alias("s_rcb2"), _weighted_sum("rcb3").alias("s_rcb3"),
        _weighted_sum("rcb4").alias("s_rcb4"), _weighted_sum("rcb5").alias("s_rcb5"),
        _mean("med_rent").alias("mgr"), _mean("med_val").alias("mpv"), _mean("med_inc").alias("mhi"))
    c = F.col
    if compat:
        rb = c("s_as") / F.lit(100.0)
        pca = ratio(c("p_as"), c("s_pop"))
    else:
        rb = ratio(c("s_rcb1") + c("s_rcb2") + c("s_rcb3") + c("s_rcb4") + c("s_rcb5"), c("s_rohh"))
        pca = ratio(c("s_as"), c("s_pop"))
    return sums.select(
        *target, c("s_pop").alias("pop"), ratio(c("s_pop_bp"), c("s_pop")).alias("pvr"),
        ratio(c("s_bp_u18"), c("s_pop_u18")).alias("cpr"), ratio(c("s_rohh"), c("s_thh")).alias("prh"),
        c("s_rohh").alias("rhh"), "mgr", "mpv", "mhi", rb.alias("rb"), pca.alias("pca"),
        ratio(c("s_bl"), c("s_pop")).alias("pcb"), ratio(c("s_wh"), c("s_pop")).alias("pcw"),
        ratio(c("s_his"), c("s_pop")).alias("pch"))


def interpolate_medians(weights: DataFrame, tract_wide: DataFrame) -> DataFrame:
    pieces = weights.join(tract_wide.withColumnRenamed("id", "tract_id"), "tract_id", "left")
    return pieces.groupBy("target_id").agg(_mean("med_rent").alias("mgr"), _mean("med_val").alias("mpv"),
                                           _mean("med_inc").alias("mhi"))
