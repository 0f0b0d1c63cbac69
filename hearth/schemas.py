"""Fixed schemas of every layer of the lake."""

from __future__ import annotations

from pyspark.sql import types as T

from hearth.config import CERTIFICATE_FIELDS, ENERGY_CLASSES

# One line of a landed sale text file; every field is raw text.
SALE_RECORD_COLUMNS: tuple[str, ...] = (
    "date_mutation", "nature_mutation", "valeur_fonciere", "no_voie", "type_de_voie", "voie",
    "code_postal", "commune", "code_departement", "code_commune", "nombre_de_lots", "type_local",
    "surface_reelle_bati", "nombre_pieces_principales", "surface_terrain",
)
SALE_RECORDS = T.StructType(
    [T.StructField("file_path", T.StringType(), False)]
    + [T.StructField(c, T.StringType()) for c in SALE_RECORD_COLUMNS]
)

# One record of a landed certificate JSON array file.
CERTIFICATE_DOCS = T.StructType([
    T.StructField("file_path", T.StringType(), False),
    T.StructField("position", T.IntegerType(), False),
    T.StructField("payload", T.StringType(), False),
])

# Fields read from a certificate payload, all as raw text.
CERTIFICATE_PAYLOAD_FIELDS: tuple[str, ...] = (*CERTIFICATE_FIELDS, "surface_thermique_lot")
CERTIFICATE_PAYLOAD = T.StructType([T.StructField(f, T.StringType()) for f in CERTIFICATE_PAYLOAD_FIELDS])

LAKE_FILES = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("size_bytes", T.LongType(), False),
    T.StructField("last_modified", T.TimestampType(), False),
    T.StructField("content_type", T.StringType()),
])

SILVER_SALES = T.StructType([
    T.StructField("code_departement", T.StringType()),
    T.StructField("annee", T.IntegerType()),
    T.StructField("trimestre", T.StringType()),
    T.StructField("date_mutation", T.DateType()),
    T.StructField("valeur_fonciere", T.DoubleType()),
    T.StructField("surface_reelle_bati", T.DoubleType()),
    T.StructField("prix_m2", T.DoubleType()),
    T.StructField("code_commune", T.StringType()),
    T.StructField("type_local", T.StringType()),
])
SILVER_SALES_PARTITIONS: tuple[str, ...] = ("code_departement", "annee", "trimestre")

SILVER_CERTIFICATES = T.StructType([
    T.StructField("tv016_departement_code", T.StringType()),
    T.StructField("annee", T.IntegerType()),
    T.StructField("trimestre", T.StringType()),
    T.StructField("date_etablissement_dpe", T.DateType()),
    T.StructField("code_insee_commune_actualise", T.StringType()),
    T.StructField("classe_consommation_energie", T.StringType()),
    T.StructField("classe_estimation_ges", T.StringType()),
    T.StructField("tr002_type_batiment_description", T.StringType()),
])
SILVER_CERTIFICATES_PARTITIONS: tuple[str, ...] = ("tv016_departement_code", "annee", "trimestre")

GOLD_KEY_COLUMNS: tuple[str, ...] = ("departement", "annee", "trimestre")
GOLD_REQUIRED_COLUMNS: tuple[str, ...] = (
    "departement", "annee", "trimestre", "nb_ventes", "prix_m2_median", "prix_m2_mean", "dpe_total",
)
GOLD_COUNT_COLUMNS: tuple[str, ...] = tuple(f"classe_{c}" for c in ENERGY_CLASSES)
GOLD_SHARE_COLUMNS: tuple[str, ...] = tuple(f"classe_{c}_pct" for c in ENERGY_CLASSES)
GOLD = T.StructType(
    [T.StructField(c, T.StringType()) for c in GOLD_KEY_COLUMNS]
    + [
        T.StructField("nb_ventes", T.LongType()),
        T.StructField("prix_m2_median", T.DoubleType()),
        T.StructField("prix_m2_mean", T.DoubleType()),
        T.StructField("dpe_total", T.LongType()),
    ]
    + [T.StructField(c, T.LongType()) for c in GOLD_COUNT_COLUMNS]
    + [T.StructField(c, T.DoubleType()) for c in GOLD_SHARE_COLUMNS]
)
GOLD_PARTITIONS: tuple[str, ...] = ("departement", "trimestre")

# Kept certificate tables; ``part`` is the part of the table that holds the certificate.
LATEST_CERTIFICATES = T.StructType([
    T.StructField("numero_dpe", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("vu", T.TimestampType()),
    T.StructField("date_etablissement_dpe", T.DateType()),
    T.StructField("code_insee_commune_actualise", T.StringType()),
    T.StructField("classe_consommation_energie", T.StringType()),
    T.StructField("tv016_departement_code", T.StringType()),
    T.StructField("part", T.IntegerType()),
])
CERTIFICATE_HISTORY = T.StructType([
    T.StructField("numero_dpe", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("classe", T.StringType()),
    T.StructField("valide_du", T.TimestampType()),
    T.StructField("valide_au", T.TimestampType()),
    T.StructField("part", T.IntegerType()),
])
