"""The housing preset: the feature spec of the sale-price model and table loaders.

Sales arrive with about 1% verbatim repeats (same id, same values), so every labelled job first
keeps one row per id.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from casaml.operators.prepare import FeatureSpec, prepare
from casaml.operators.relational import distinct_by_key
from casaml.sources.tables import read_table

KEY = "id"
LABEL = "sale_price"
LOG_LABEL = "LogSalePrice"

# The 79 house attributes in file order (between the key and the label).
ATTRIBUTES = (
    "ms_sub_class", "ms_zoning", "lot_frontage", "lot_area", "street", "alley", "lot_shape", "land_contour",
    "utilities", "lot_config", "land_slope", "neighborhood", "condition1", "condition2", "bldg_type",
    "house_style", "overall_qual", "overall_cond", "year_built", "year_remod_add", "roof_style", "roof_matl",
    "exterior1st", "exterior2nd", "mas_vnr_type", "mas_vnr_area", "exter_qual", "exter_cond", "foundation",
    "bsmt_qual", "bsmt_cond", "bsmt_exposure", "bsmt_fin_type1", "bsmt_fin_sf1", "bsmt_fin_type2",
    "bsmt_fin_sf2", "bsmt_unf_sf", "total_bsmt_sf", "heating", "heating_qc", "central_air", "electrical",
    "first_flr_sf", "second_flr_sf", "low_qual_fin_sf", "gr_liv_area", "bsmt_full_bath", "bsmt_half_bath",
    "full_bath", "half_bath", "bedroom_abv_gr", "kitchen_abv_gr", "kitchen_qual", "tot_rms_abv_grd",
    "functional", "fireplaces", "fireplace_qu", "garage_type", "garage_yr_blt", "garage_finish", "garage_cars",
    "garage_area", "garage_qual", "garage_cond", "paved_drive", "wood_deck_sf", "open_porch_sf",
    "enclosed_porch", "three_ssn_porch", "screen_porch", "pool_area", "pool_qc", "fence", "misc_feature",
    "misc_val", "mo_sold", "yr_sold", "sale_type", "sale_condition")

# The 36 integer attributes; the other 43 are string levels.
INTEGER_ATTRIBUTES = (
    "ms_sub_class", "lot_frontage", "lot_area", "overall_qual", "overall_cond", "year_built", "year_remod_add",
    "mas_vnr_area", "bsmt_fin_sf1", "bsmt_fin_sf2", "bsmt_unf_sf", "total_bsmt_sf", "first_flr_sf",
    "second_flr_sf", "low_qual_fin_sf", "gr_liv_area", "bsmt_full_bath", "bsmt_half_bath", "full_bath",
    "half_bath", "bedroom_abv_gr", "kitchen_abv_gr", "tot_rms_abv_grd", "fireplaces", "garage_yr_blt",
    "garage_cars", "garage_area", "wood_deck_sf", "open_porch_sf", "enclosed_porch", "three_ssn_porch",
    "screen_porch", "pool_area", "misc_val", "mo_sold", "yr_sold")
STRING_ATTRIBUTES = tuple(c for c in ATTRIBUTES if c not in INTEGER_ATTRIBUTES)

# Integer columns whose missing value means "none" and is read as 0.
ZERO_FILL = ("lot_frontage", "mas_vnr_area", "bsmt_fin_sf1", "bsmt_fin_sf2", "bsmt_unf_sf",
             "total_bsmt_sf", "bsmt_full_bath", "bsmt_half_bath", "garage_yr_blt", "garage_cars",
             "garage_area")

# The nine derived features, in the order they are appended.
DERIVATIONS = (
    ("weighted_sum", "TotalBath", {"full_bath": 1.0, "half_bath": 0.5, "bsmt_full_bath": 1.0,
                                   "bsmt_half_bath": 0.5}),
    ("total", "TotalArea", ["gr_liv_area", "total_bsmt_sf"]),
    ("total", "TotalFloorSF", ["first_flr_sf", "second_flr_sf"]),
    ("difference", "RemodelledAge", "year_remod_add", "year_built"),
    ("difference", "Age", 2010, "year_built"),
    ("equals_literal", "IsRegularLotShape", "lot_shape", "Reg"),
    ("differs", "IsRemodeled", "year_built", "year_remod_add"),
    ("equals", "VeryNewHouse", "year_built", "yr_sold"),
    ("total", "TotalPorchSF", ["open_porch_sf", "enclosed_porch", "three_ssn_porch", "screen_porch"]),
)

# Inputs consumed by the derivations and removed afterwards.
DROPPED = ("full_bath", "half_bath", "bsmt_full_bath", "bsmt_half_bath", "first_flr_sf",
           "second_flr_sf", "gr_liv_area", "total_bsmt_sf", "open_porch_sf", "enclosed_porch",
           "three_ssn_porch", "screen_porch", "year_remod_add", "year_built")

# Recode tables: upper-cased level -> integer code. These values fix the model's ordinal scales.
BASEMENT_FINISH_CODES = {"NA": 1, "NO BASEMENT": 1, "UNF": 2, "LWQ": 3, "REC": 4, "BLQ": 5, "ALQ": 6,
                         "GLQ": 7}
QUALITY_CODES = {"NA": 1, "NO FIREPLACE": 1, "NO POOL": 1, "NO BASEMENT": 1, "NO GARAGE": 1, "PO": 2,
                 "FA": 3, "TA": 4, "GD": 5, "EX": 6}
GARAGE_FINISH_CODES = {"NA": 1, "UNF": 2, "RFN": 3, "FIN": 4}
BASEMENT_EXPOSURE_CODES = {"NA": 1, "NO": 2, "MN": 3, "AV": 4, "GD": 5}
SUBCLASS_GROUPS = {"30": 1, "45": 2, "90": 2, "150": 2, "160": 2, "180": 2, "190": 2, "40": 3, "50": 3,
                   "85": 3, "20": 4, "70": 4, "75": 4, "80": 4, "120": 4, "60": 5}
SALE_CONDITION_GROUPS = {"NORMAL": 1, "PARTIAL": 1, "ABNORML": 2, "ADJLAND": 2, "ALLOCA": 2, "FAMILY": 2}
FENCE_CODES = {"NA": 1, "MNWW": 2, "GDWO": 3, "MNPRV": 4, "GDPRV": 5}

QUALITY_COLUMNS = ("exter_qual", "exter_cond", "kitchen_qual", "fireplace_qu", "garage_qual", "pool_qc",
                   "bsmt_qual", "bsmt_cond", "heating_qc", "garage_cond")

# The 17 recoded columns, in recode order.
RECODES = {
    "bsmt_fin_type1": BASEMENT_FINISH_CODES,
    "bsmt_fin_type2": BASEMENT_FINISH_CODES,
    **{c: QUALITY_CODES for c in QUALITY_COLUMNS},
    "garage_finish": GARAGE_FINISH_CODES,
    "bsmt_exposure": BASEMENT_EXPOSURE_CODES,
    "ms_sub_class": SUBCLASS_GROUPS,
    "sale_condition": SALE_CONDITION_GROUPS,
    "fence": FENCE_CODES,
}

# Integer columns that are also treated as categorical (years and month of sale).
ALSO_CATEGORICAL = ("garage_yr_blt", "mo_sold", "yr_sold")
NEVER_FEATURES = (LABEL, LOG_LABEL, KEY)

HOUSING_SPEC = FeatureSpec(
    key=KEY, label=LABEL, zero_fill=ZERO_FILL, derivations=DERIVATIONS, drop=DROPPED,
    recodes=RECODES, also_categorical=ALSO_CATEGORICAL, never_features=NEVER_FEATURES)


def load_sales(spark: SparkSession, base_dir: str, columns=None) -> DataFrame:
    """Labelled sales, one row per id (verbatim repeats removed).

    With ``columns``, only the key and those columns are read and de-duplicated: repeats are
    verbatim, so de-duplicating the projection gives the same rows, and the Parquet scan reads
    just those columns.
    """
    sales = read_table(spark, base_dir, "house_sales")
    if columns is not None:
        sales = sales.select(KEY, *[c for c in columns if c != KEY])
    return distinct_by_key(sales, KEY)


def load_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "house_listings")


def load_synthetic(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "synthetic_sales")


def prepare_houses(df: DataFrame) -> DataFrame:
    """Fill, derive, drop and recode house rows with the housing spec."""
    return prepare(df, HOUSING_SPEC)


def prepared_sales(spark: SparkSession, base_dir: str, choose: Callable[[DataFrame], Sequence[str]] | None = None) -> DataFrame:
    """Sales, one row per id, prepared for modelling.

    ``choose`` picks columns of the prepared table to keep besides the key and the label. Repeats are verbatim, so they
    are removed after preparation: only what is kept is shuffled, and only what it is made from is read.
    """
    prepared = prepare_houses(read_table(spark, base_dir, "house_sales"))
    if choose is not None:
        kept = {KEY, LABEL, *choose(prepared)}
        prepared = prepared.select([c for c in prepared.columns if c in kept])
    return distinct_by_key(prepared, KEY)
