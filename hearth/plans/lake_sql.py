"""DuckDB statements that state what the silver and gold jobs return.

They run over the landing tables registered as views under their own names
(``sale_records``, ``certificate_docs``, ``lake_files``, ``departments``) and serve
as independent checks of the Spark jobs. Rounding is written as scale, round half
to even, unscale, the same arithmetic as the jobs.
"""

from __future__ import annotations


def r(expr: str, digits: int) -> str:
    """SQL rounding half to even at ``digits`` decimals."""
    if digits == 0:
        return f"(round_even(({expr}), 0) + 0.0)"
    scale = f"{10 ** digits}.0"
    return f"(round_even(({expr}) * {scale}, 0) / {scale} + 0.0)"


def clean_code_sql(expr: str) -> str:
    """SQL form of the code cleaning: strip, drop a ``.0`` after digits, empty is null."""
    inner = f"regexp_replace(regexp_replace({expr}, '^\\s+|\\s+$', '', 'g'), '^(\\d*)\\.0$', '\\1')"
    return f"nullif({inner}, '')"


KEY_SQL = "regexp_extract(file_path, '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/]*/(.*)$', 1)"

# Silver sales with the default parameters: years 2020 and 2021, first file per
# year, departments 34, 59 and 92.
SILVER_SALES_CTE = f"""
sale_keyed AS (
  SELECT *, {KEY_SQL} AS _k FROM sale_records
), sale_years AS (
  SELECT *, CASE WHEN split_part(_k, '/', 1) = 'dvf' AND len(string_split(_k, '/')) >= 3
                 THEN split_part(_k, '/', 2) END AS _yf
  FROM sale_keyed
), sale_firsts AS (
  SELECT _yf, min(file_path) AS _fp FROM sale_years WHERE _yf IN ('2020', '2021') GROUP BY _yf
), sale_picked AS (
  SELECT y.* FROM sale_years y JOIN sale_firsts f ON y.file_path = f._fp
), sale_parsed AS (
  SELECT file_path, code_departement, code_commune, type_local,
         valeur_fonciere AS _vr, surface_reelle_bati AS _sr,
         TRY_CAST(replace(valeur_fonciere, ',', '.') AS DOUBLE) AS _v,
         TRY_CAST(replace(surface_reelle_bati, ',', '.') AS DOUBLE) AS _s,
         CASE WHEN regexp_full_match(date_mutation, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}')
              THEN CAST(try_strptime(date_mutation, '%d/%m/%Y') AS DATE) END AS _d
  FROM sale_picked
), sale_reasoned AS (
  SELECT *, CASE
      WHEN _vr IS NULL OR _vr IN ('', 'NA') OR _sr IS NULL OR _sr IN ('', 'NA') THEN 'missing'
      WHEN _v IS NULL OR isnan(_v) OR _s IS NULL OR isnan(_s) THEN 'not_a_number'
      WHEN _s <= 0 THEN 'surface_not_positive'
      WHEN _d IS NULL THEN 'bad_date'
      WHEN code_departement IS NULL OR code_departement NOT IN ('34', '59', '92') THEN 'out_of_scope'
    END AS reason
  FROM sale_parsed
), silver_sales AS (
  SELECT code_departement, CAST(year(_d) AS INTEGER) AS annee,
         CAST(year(_d) AS VARCHAR) || 'Q' || CAST(quarter(_d) AS VARCHAR) AS trimestre,
         _d AS date_mutation, _v AS valeur_fonciere, _s AS surface_reelle_bati, _v / _s AS prix_m2,
         code_commune, type_local
  FROM sale_reasoned WHERE reason IS NULL
)"""

# Silver certificates of department folders 34, 59 and 92.
SILVER_CERTIFICATES_CTE = f"""
cert_fields AS (
  SELECT json_extract_string(payload, '$.tv016_departement_code') AS _dept,
         json_extract_string(payload, '$.date_etablissement_dpe') AS _date,
         json_extract_string(payload, '$.code_insee_commune_actualise') AS _commune,
         json_extract_string(payload, '$.classe_consommation_energie') AS _cls,
         json_extract_string(payload, '$.classe_estimation_ges') AS _ges,
         json_extract_string(payload, '$.tr002_type_batiment_description') AS _type
  FROM (SELECT *, {KEY_SQL} AS _k FROM certificate_docs)
  WHERE split_part(_k, '/', 1) = 'dpe' AND len(string_split(_k, '/')) >= 3
    AND split_part(_k, '/', 2) IN ('34', '59', '92')
), cert_clean AS (
  SELECT {clean_code_sql('_dept')} AS tv016_departement_code,
         CASE WHEN regexp_full_match(_date, '(\\d{{4}}-\\d{{2}}-\\d{{2}})([T ].*)?')
              THEN CAST(try_strptime(substr(_date, 1, 10), '%Y-%m-%d') AS DATE) END AS date_etablissement_dpe,
         {clean_code_sql('_commune')} AS code_insee_commune_actualise,
         {clean_code_sql('_cls')} AS classe_consommation_energie,
         {clean_code_sql('_ges')} AS classe_estimation_ges,
         {clean_code_sql('_type')} AS tr002_type_batiment_description
  FROM cert_fields
), silver_certificates AS (
  SELECT tv016_departement_code, CAST(year(date_etablissement_dpe) AS INTEGER) AS annee,
         CAST(year(date_etablissement_dpe) AS VARCHAR) || 'Q' || CAST(quarter(date_etablissement_dpe) AS VARCHAR) AS trimestre,
         date_etablissement_dpe, code_insee_commune_actualise, classe_consommation_energie,
         classe_estimation_ges, tr002_type_batiment_description
  FROM cert_clean
  WHERE tv016_departement_code IN ('34', '59', '92') AND date_etablissement_dpe IS NOT NULL
)"""

_CLASSES = "ABCDEFG"

GOLD_CTE = SILVER_SALES_CTE + "," + SILVER_CERTIFICATES_CTE + f""",
gold_sales AS (
  SELECT code_departement AS departement, trimestre, count(*) AS nb_ventes,
         {r('median(prix_m2)', 0)} AS prix_m2_median, {r('avg(prix_m2)', 0)} AS prix_m2_mean
  FROM silver_sales GROUP BY 1, 2
), gold_certs AS (
  SELECT tv016_departement_code AS departement, trimestre,
         {", ".join(f"count(*) FILTER (WHERE classe_consommation_energie = '{c}') AS classe_{c}" for c in _CLASSES)}
  FROM silver_certificates WHERE classe_consommation_energie IN ({", ".join(f"'{c}'" for c in _CLASSES)})
  GROUP BY 1, 2
), gold AS (
  SELECT s.departement, substr(s.trimestre, 1, 4) AS annee, s.trimestre, s.nb_ventes,
         s.prix_m2_median, s.prix_m2_mean,
         {" + ".join(f"c.classe_{c}" for c in _CLASSES)} AS dpe_total,
         {", ".join(f"c.classe_{c}" for c in _CLASSES)},
         {", ".join(r(f"c.classe_{c} / ({' + '.join(f'c.classe_{k}' for k in _CLASSES)}) * 100", 1) + f" AS classe_{c}_pct" for c in _CLASSES)}
  FROM gold_sales s LEFT JOIN gold_certs c ON s.departement = c.departement AND s.trimestre = c.trimestre
)"""


def with_gold(select: str) -> str:
    """A statement over the gold table of the default parameters."""
    return "WITH " + GOLD_CTE + "\n" + select


def with_silver(select: str) -> str:
    """A statement over both silver tables of the default parameters."""
    return "WITH " + SILVER_SALES_CTE + "," + SILVER_CERTIFICATES_CTE + "\n" + select
