"""Column sets and schemas that the catalog stages exchange."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine measures of a star, in catalog order.
MEASURES = ["ra", "dec", "parallax", "pmra", "pmdec", "phot_g_mean_mag",
            "bp_rp", "teff_gspphot", "distance_gspphot"]

# The archive's 12-column export: key, nine measures, fit quality and variability flag.
ARCHIVE_COLUMNS = ["source_id", *MEASURES, "ruwe", "phot_variable_flag"]

# The older 11-column export: key, the first seven measures, then teff_val, radius_val, lum_val.
LEGACY_COLUMNS = ["source_id", *MEASURES[:7], "teff_val", "radius_val", "lum_val"]

# Numeric fields a message may carry (both column sets).
MESSAGE_NUMBER_FIELDS = [*MEASURES, "ruwe", "teff_val", "radius_val", "lum_val"]

# The four model features and the two model targets.
FEATURES = ["ra", "dec", "pmra", "pmdec"]
TARGETS = ["ra_future", "dec_future"]

# Columns that must all be present for an archive row to be "complete".
COMPLETE_REQUIRED = ["phot_g_mean_mag", "parallax", "teff_gspphot"]
LEGACY_COMPLETE_REQUIRED = ["phot_g_mean_mag", "parallax", "teff_val"]

_D = T.DoubleType()

ARCHIVE_SCHEMA = T.StructType(
    [T.StructField("source_id", T.LongType())]
    + [T.StructField(c, _D) for c in MEASURES]
    + [T.StructField("ruwe", _D), T.StructField("phot_variable_flag", T.StringType())])

STAR_SCHEMA = T.StructType(
    [T.StructField("source_id", T.LongType())] + [T.StructField(c, _D) for c in MEASURES])

CLEANED_SCHEMA = T.StructType(list(STAR_SCHEMA.fields) + [T.StructField("processed_at", T.TimestampType())])

LOCATION_TYPE = T.StructType([T.StructField("type", T.StringType()),
                              T.StructField("coordinates", T.ArrayType(_D))])

CATALOG_SCHEMA = T.StructType(list(CLEANED_SCHEMA.fields) + [T.StructField("location", LOCATION_TYPE)])

# The dashboard's prediction table: 20 declared columns, in order.
PREDICTION_COLUMNS = [*MEASURES, "processed_at", "longitude", "latitude", "cluster",
                      "ra_future", "dec_future", "pred_ra_linear", "pred_dec_linear",
                      "pred_ra_mlp", "pred_dec_mlp", "outlier"]

PREDICTION_SCHEMA = T.StructType(
    [T.StructField(c, _D) for c in MEASURES]
    + [T.StructField("processed_at", T.LongType()), T.StructField("longitude", _D),
       T.StructField("latitude", _D), T.StructField("cluster", T.LongType())]
    + [T.StructField(c, _D) for c in ["ra_future", "dec_future", "pred_ra_linear",
                                      "pred_dec_linear", "pred_ra_mlp", "pred_dec_mlp"]]
    + [T.StructField("outlier", T.BooleanType())])
