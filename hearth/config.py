"""Default parameters of the study.

These are the values the analyses were designed around; every job takes them as
arguments so another scope can be studied without code changes.
"""

from __future__ import annotations

# Departments studied by default.
DEFAULT_DEPARTMENTS: tuple[str, ...] = ("34", "59", "92")

# Sale files of these years are cleaned by default.
DEFAULT_YEARS: tuple[int, ...] = (2020, 2021)

# Issue-date window of the certificate fetch, both ends inclusive.
DEFAULT_CERTIFICATE_START = "2020-01-01"
DEFAULT_CERTIFICATE_END = "2021-06-30"

# Valid energy classes, best to worst.
ENERGY_CLASSES: tuple[str, ...] = ("A", "B", "C", "D", "E", "F", "G")

# Poorly rated homes ("passoires").
POOR_CLASSES: tuple[str, ...] = ("F", "G")

# Records per landed certificate batch file.
CERTIFICATE_BATCH_SIZE = 10_000

# Assumed green premium over the median price, per class (a fixed scenario).
GREEN_PREMIUM_FACTORS: dict[str, float] = {"A": 1.15, "B": 1.10}

# Years recognised in the names of incoming sale files, tried in this order.
ROUTING_YEARS: tuple[int, ...] = (2020, 2021, 2022, 2023)

# Extensions of incoming sale files that are taken.
ROUTING_EXTENSIONS: tuple[str, ...] = (".txt", ".TXT", ".csv", ".CSV")

# Raw sale headers used by the cleaning, and their column names.
SALE_HEADERS: dict[str, str] = {
    "Date mutation": "date_mutation",
    "Valeur fonciere": "valeur_fonciere",
    "Code departement": "code_departement",
    "Code commune": "code_commune",
    "Type local": "type_local",
    "Surface reelle bati": "surface_reelle_bati",
}

# Fields requested from every certificate record.
CERTIFICATE_FIELDS: tuple[str, ...] = (
    "numero_dpe",
    "date_etablissement_dpe",
    "code_insee_commune_actualise",
    "classe_consommation_energie",
    "classe_estimation_ges",
    "tr002_type_batiment_description",
    "tv016_departement_code",
)
