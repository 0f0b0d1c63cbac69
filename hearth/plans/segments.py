"""The four price-proxy segmentations of departments: size, property type, density, price tier.

All four label departments from price alone (the mean of their cells' median
price against the market): they are scenarios named after what the price level
is taken to stand for, not measurements of size, type or density.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.config import ENERGY_CLASSES, POOR_CLASSES
from hearth.functions.numeric import round_half_even
from hearth.operators.relational import require_columns
from hearth.operators.segments import (
    RuleSet,
    label_departments,
    labelled_cells,
    segment_cell_stats,
    segment_class_totals,
    segment_energy_ratios,
    segment_members,
)
from hearth.plans.lake_sql import r, with_gold

SEGMENT_REQUIRED = ("departement", "trimestre", "nb_ventes", "prix_m2_median", "dpe_total",
                    *[f"classe_{c}" for c in ENERGY_CLASSES])

SIZE = RuleSet("categorie_taille", ((">", lambda mu, s: mu, "petits_logements"),), "grands_logements")
PROPERTY_TYPE = RuleSet("type_bien_dominant", (
    (">", lambda mu, s: mu * 1.1, "appartements_dominants"),
    ("<", lambda mu, s: mu * 0.9, "maisons_dominantes"),
), "mixte")
DENSITY = RuleSet("densite_urbaine", (
    (">", lambda mu, s: mu * 1.2, "tres_urbain"),
    (">", lambda mu, s: mu * 1.05, "urbain"),
    (">", lambda mu, s: mu * 0.9, "periurbain"),
), "rural")
PRICE_TIER = RuleSet("segment_prix", (
    (">", lambda mu, s: mu + s, "luxe"),
    (">", lambda mu, s: mu, "haut_de_gamme"),
    (">", lambda mu, s: mu - s, "moyen"),
), "accessible")

# Classes counted as efficient by each segmentation.
SIZE_EFFICIENT = ("A", "B")
OTHER_EFFICIENT = ("A", "B", "C")


def _labels(gold: DataFrame, rules: RuleSet) -> DataFrame:
    require_columns(gold, SEGMENT_REQUIRED, "gold")
    return label_departments(gold, rules, ENERGY_CLASSES)


def segments(gold: DataFrame, rules: RuleSet, with_range: bool = False) -> DataFrame:
    """Per department: rounded mean, rounded std and the label (plus min and max for tiers)."""
    labels = _labels(gold, rules)
    cols = ["departement", F.col("m").alias("prix_moyen"), round_half_even("_std", 2).alias("prix_std")]
    if with_range:
        cols += [round_half_even("_min", 2).alias("prix_min"), round_half_even("_max", 2).alias("prix_max")]
    return labels.select(*cols, rules.column)


def department_detail(gold: DataFrame, rules: RuleSet, with_range: bool = False) -> DataFrame:
    """Per department with several cells: label, rounded mean and std, cells, sales, certificates."""
    labels = _labels(gold, rules).where(F.col("nb_periodes") > 1)
    cols = ["departement", rules.column, F.col("m").alias("prix_m2_moyen"),
            round_half_even("_std", 2).alias("prix_m2_std")]
    if with_range:
        cols += [round_half_even("_min", 2).alias("prix_m2_min"), round_half_even("_max", 2).alias("prix_m2_max")]
    return labels.select(*cols, "nb_periodes", "total_ventes", "total_dpe")


def size_department_detail(gold: DataFrame) -> DataFrame:
    """Per department with several cells: size label, mean, price-certificate correlation, cells."""
    from hearth.functions.numeric import corr0
    labels = _labels(gold, SIZE)
    corr = gold.groupBy("departement").agg(corr0("prix_m2_median", "dpe_total").alias("correlation_prix_dpe"))
    return (labels.where(F.col("nb_periodes") > 1).join(corr, "departement")
            .select("departement", SIZE.column, F.col("m").alias("prix_m2_moyen"), "correlation_prix_dpe",
                    "nb_periodes"))


def class_totals(gold: DataFrame, rules: RuleSet) -> DataFrame:
    """Class totals per segment, every segment present."""
    return segment_class_totals(gold, _labels(gold, rules), rules, ENERGY_CLASSES)


def energy_ratios(gold: DataFrame, rules: RuleSet, efficient: tuple[str, ...]) -> DataFrame:
    """Efficient and poor shares per segment with certificates."""
    return segment_energy_ratios(_labels(gold, rules), rules, efficient, POOR_CLASSES, ENERGY_CLASSES)


def members(gold: DataFrame, rules: RuleSet, with_sigma: bool = False) -> DataFrame:
    """Departments of every segment, with the market mean (and std for tiers)."""
    return segment_members(gold, _labels(gold, rules), rules, with_sigma)


def volatility(gold: DataFrame, rules: RuleSet, with_sales: bool = False) -> DataFrame:
    """Per segment with departments: price level and volatility over all its cells."""
    stats = segment_cell_stats(gold, _labels(gold, rules), rules)
    cv = F.when(F.col("_std").isNotNull() & (F.col("_mean") != 0),
                round_half_even(F.col("_std") / F.col("_mean") * 100, 2))
    cols = [rules.column, "nb_departements", round_half_even("_mean", 2).alias("prix_m2_moyen"),
            round_half_even("_std", 2).alias("volatilite_prix"), cv.alias("coefficient_variation")]
    if with_sales:
        cols.append("total_ventes")
    return stats.select(*cols)


def correlation(gold: DataFrame, rules: RuleSet, with_std: bool = True) -> DataFrame:
    """Per segment with more than one cell in all: correlation of price with certificate volume."""
    stats = segment_cell_stats(gold, _labels(gold, rules), rules).where(F.col("_cells") > 1)
    cols = [rules.column, "nb_departements", "correlation_prix_dpe",
            round_half_even("_mean", 2).alias("prix_m2_moyen")]
    if with_std:
        cols.append(round_half_even("_std", 2).alias("volatilite_prix"))
    return stats.select(*cols)


def concentration(gold: DataFrame, rules: RuleSet) -> DataFrame:
    """Each non-empty segment's percentage of all sales."""
    labels = _labels(gold, rules)
    total = gold.agg(F.sum("nb_ventes").alias("t")).scalar()
    per = labelled_cells(gold, labels, rules).groupBy(rules.column).agg(F.sum("nb_ventes").alias("_v"))
    return per.select(rules.column, round_half_even(F.col("_v") / total * 100, 2).alias("part_ventes_pct"))


# Size -------------------------------------------------------------------------------------

def size_segments(gold: DataFrame) -> DataFrame:
    return segments(gold, SIZE)


def size_class_totals(gold: DataFrame) -> DataFrame:
    return class_totals(gold, SIZE)


def size_energy_ratios(gold: DataFrame) -> DataFrame:
    return energy_ratios(gold, SIZE, SIZE_EFFICIENT)


def size_members(gold: DataFrame) -> DataFrame:
    return members(gold, SIZE)


# Property type ----------------------------------------------------------------------------

def type_segments(gold: DataFrame) -> DataFrame:
    return segments(gold, PROPERTY_TYPE)


def type_department_detail(gold: DataFrame) -> DataFrame:
    return department_detail(gold, PROPERTY_TYPE)


def type_class_totals(gold: DataFrame) -> DataFrame:
    return class_totals(gold, PROPERTY_TYPE)


def type_energy_ratios(gold: DataFrame) -> DataFrame:
    return energy_ratios(gold, PROPERTY_TYPE, OTHER_EFFICIENT)


def type_volatility(gold: DataFrame) -> DataFrame:
    return volatility(gold, PROPERTY_TYPE)


def type_members(gold: DataFrame) -> DataFrame:
    return members(gold, PROPERTY_TYPE)


# Density ----------------------------------------------------------------------------------

def density_segments(gold: DataFrame) -> DataFrame:
    return segments(gold, DENSITY)


def density_department_detail(gold: DataFrame) -> DataFrame:
    return department_detail(gold, DENSITY)


def density_class_totals(gold: DataFrame) -> DataFrame:
    return class_totals(gold, DENSITY)


def density_energy_ratios(gold: DataFrame) -> DataFrame:
    return energy_ratios(gold, DENSITY, OTHER_EFFICIENT)


def density_correlation(gold: DataFrame) -> DataFrame:
    return correlation(gold, DENSITY, with_std=True)


def density_concentration(gold: DataFrame) -> DataFrame:
    return concentration(gold, DENSITY)


def density_members(gold: DataFrame) -> DataFrame:
    return members(gold, DENSITY)


# Price tier -------------------------------------------------------------------------------

def tier_segments(gold: DataFrame) -> DataFrame:
    return segments(gold, PRICE_TIER, with_range=True)


def tier_department_detail(gold: DataFrame) -> DataFrame:
    return department_detail(gold, PRICE_TIER, with_range=True)


def tier_class_totals(gold: DataFrame) -> DataFrame:
    return class_totals(gold, PRICE_TIER)


def tier_energy_ratios(gold: DataFrame) -> DataFrame:
    return energy_ratios(gold, PRICE_TIER, OTHER_EFFICIENT)


def tier_volatility(gold: DataFrame) -> DataFrame:
    return volatility(gold, PRICE_TIER, with_sales=True)


def tier_correlation(gold: DataFrame) -> DataFrame:
    return correlation(gold, PRICE_TIER, with_std=False)


def tier_members(gold: DataFrame) -> DataFrame:
    return members(gold, PRICE_TIER, with_sigma=True)


# DuckDB statements ------------------------------------------------------------------------

_SEG_RULES = {
    "categorie_taille": ("CASE WHEN m > mu THEN 'petits_logements' ELSE 'grands_logements' END",
                         ["petits_logements", "grands_logements"]),
    "type_bien_dominant": ("CASE WHEN m > mu * 1.1 THEN 'appartements_dominants' WHEN m < mu * 0.9 "
                           "THEN 'maisons_dominantes' ELSE 'mixte' END",
                           ["appartements_dominants", "maisons_dominantes", "mixte"]),
    "densite_urbaine": ("CASE WHEN m > mu * 1.2 THEN 'tres_urbain' WHEN m > mu * 1.05 THEN 'urbain' "
                        "WHEN m > mu * 0.9 THEN 'periurbain' ELSE 'rural' END",
                        ["tres_urbain", "urbain", "periurbain", "rural"]),
    "segment_prix": ("CASE WHEN m > mu + sigma THEN 'luxe' WHEN m > mu THEN 'haut_de_gamme' "
                     "WHEN m > mu - sigma THEN 'moyen' ELSE 'accessible' END",
                     ["luxe", "haut_de_gamme", "moyen", "accessible"]),
}


def _seg_sql(column: str, select: str) -> str:
    rule, labels = _SEG_RULES[column]
    values = ", ".join(f"('{x}')" for x in labels)
    return with_gold(f""",
mk AS (SELECT avg(prix_m2_median)::DOUBLE AS mu, stddev_samp(prix_m2_median) AS sigma FROM gold),
prof AS (
  SELECT departement, {r('avg(prix_m2_median)', 2)} AS m, stddev_samp(prix_m2_median) AS sd,
         min(prix_m2_median) AS mn, max(prix_m2_median) AS mx, count(*) AS nb_periodes,
         sum(nb_ventes)::BIGINT AS total_ventes, coalesce(sum(dpe_total), 0)::BIGINT AS total_dpe,
         {", ".join(f"coalesce(sum(classe_{c}), 0) AS s_{c}" for c in ENERGY_CLASSES)}
  FROM gold GROUP BY 1),
lab AS (SELECT prof.*, {rule} AS {column} FROM prof, mk),
seg_labels AS (SELECT * FROM (VALUES {values}) t({column})),
cells AS (SELECT gold.*, lab.{column} FROM gold JOIN lab USING (departement))
{select}""")


def _corr(x: str, y: str) -> str:
    from hearth.plans.spatial import corr_sql
    return corr_sql(x, y)


def _class_totals_sql(col: str) -> str:
    return _seg_sql(col, f"""
SELECT l.{col}, c.classe, coalesce(sum(CASE c.classe {" ".join(f"WHEN '{k}' THEN s_{k}" for k in ENERGY_CLASSES)} END), 0)::BIGINT AS total
FROM seg_labels l CROSS JOIN (VALUES {", ".join(f"('{k}')" for k in ENERGY_CLASSES)}) c(classe)
LEFT JOIN lab ON lab.{col} = l.{col} GROUP BY 1, 2""")


def _ratios_sql(col: str, eff: tuple[str, ...]) -> str:
    tot = " + ".join(f"sum(s_{k})" for k in ENERGY_CLASSES)
    e = " + ".join(f"sum(s_{k})" for k in eff)
    b = " + ".join(f"sum(s_{k})" for k in POOR_CLASSES)
    return _seg_sql(col, f"""
SELECT {col}, ({tot})::BIGINT AS total_logements, {r(f'({e}) / ({tot}) * 100', 2)} AS ratio_performants,
       {r(f'({b}) / ({tot}) * 100', 2)} AS ratio_passoires,
       CASE WHEN ({b}) = 0 THEN 'Infinity'::DOUBLE ELSE {r(f'({e}) / ({b})', 2)} END AS ratio_performants_passoires
FROM lab GROUP BY 1 HAVING ({tot}) > 0""")


def _members_sql(col: str, sigma: bool = False) -> str:
    extra = f", {r('(SELECT sigma FROM mk)', 2)} AS prix_m2_std_global" if sigma else ""
    return _seg_sql(col, f"""
SELECT l.{col}, coalesce(list_sort(list(lab.departement) FILTER (WHERE lab.departement IS NOT NULL)), []::VARCHAR[]) AS departements,
       {r('(SELECT mu FROM mk)', 2)} AS prix_m2_moyen_global{extra}
FROM seg_labels l LEFT JOIN lab ON lab.{col} = l.{col} GROUP BY 1""")


def _volatility_sql(col: str, sales: bool = False) -> str:
    extra = ", sum(nb_ventes)::BIGINT AS total_ventes" if sales else ""
    return _seg_sql(col, f"""
SELECT {col}, count(DISTINCT departement) AS nb_departements, {r('avg(prix_m2_median)', 2)} AS prix_m2_moyen,
       {r('stddev_samp(prix_m2_median)', 2)} AS volatilite_prix,
       CASE WHEN avg(prix_m2_median) <> 0 THEN {r('stddev_samp(prix_m2_median) / avg(prix_m2_median) * 100', 2)} END
         AS coefficient_variation{extra}
FROM cells GROUP BY 1""")


def _correlation_sql(col: str, std: bool) -> str:
    extra = f", {r('stddev_samp(prix_m2_median)', 2)} AS volatilite_prix" if std else ""
    return _seg_sql(col, f"""
SELECT {col}, count(DISTINCT departement) AS nb_departements, {_corr('prix_m2_median', 'dpe_total')} AS correlation_prix_dpe,
       {r('avg(prix_m2_median)', 2)} AS prix_m2_moyen{extra}
FROM cells GROUP BY 1 HAVING count(*) > 1""")


def _detail_sql(col: str, rng: bool) -> str:
    extra = f", {r('mn', 2)} AS prix_m2_min, {r('mx', 2)} AS prix_m2_max" if rng else ""
    return _seg_sql(col, f"""
SELECT departement, {col}, m AS prix_m2_moyen, {r('sd', 2)} AS prix_m2_std{extra}, nb_periodes, total_ventes, total_dpe
FROM lab WHERE nb_periodes > 1""")


def _segments_sql(col: str, rng: bool) -> str:
    extra = f", {r('mn', 2)} AS prix_min, {r('mx', 2)} AS prix_max" if rng else ""
    return _seg_sql(col, f"SELECT departement, m AS prix_moyen, {r('sd', 2)} AS prix_std{extra}, {col} FROM lab")


SIZE_SEGMENTS_SQL = _segments_sql("categorie_taille", False)
SIZE_DEPARTMENT_DETAIL_SQL = _seg_sql("categorie_taille", f"""
SELECT lab.departement, categorie_taille, m AS prix_m2_moyen, c.k AS correlation_prix_dpe, nb_periodes
FROM lab JOIN (SELECT departement, {_corr('prix_m2_median', 'dpe_total')} AS k FROM gold GROUP BY 1) c USING (departement)
WHERE nb_periodes > 1""")
SIZE_CLASS_TOTALS_SQL = _class_totals_sql("categorie_taille")
SIZE_ENERGY_RATIOS_SQL = _ratios_sql("categorie_taille", SIZE_EFFICIENT)
SIZE_MEMBERS_SQL = _members_sql("categorie_taille")
TYPE_SEGMENTS_SQL = _segments_sql("type_bien_dominant", False)
TYPE_DEPARTMENT_DETAIL_SQL = _detail_sql("type_bien_dominant", False)
TYPE_CLASS_TOTALS_SQL = _class_totals_sql("type_bien_dominant")
TYPE_ENERGY_RATIOS_SQL = _ratios_sql("type_bien_dominant", OTHER_EFFICIENT)
TYPE_VOLATILITY_SQL = _volatility_sql("type_bien_dominant")
TYPE_MEMBERS_SQL = _members_sql("type_bien_dominant")
DENSITY_SEGMENTS_SQL = _segments_sql("densite_urbaine", False)
DENSITY_DEPARTMENT_DETAIL_SQL = _detail_sql("densite_urbaine", False)
DENSITY_CLASS_TOTALS_SQL = _class_totals_sql("densite_urbaine")
DENSITY_ENERGY_RATIOS_SQL = _ratios_sql("densite_urbaine", OTHER_EFFICIENT)
DENSITY_CORRELATION_SQL = _correlation_sql("densite_urbaine", True)
DENSITY_CONCENTRATION_SQL = _seg_sql("densite_urbaine", f"""
SELECT densite_urbaine, {r('sum(nb_ventes) / (SELECT sum(nb_ventes) FROM gold) * 100', 2)} AS part_ventes_pct
FROM cells GROUP BY 1""")
DENSITY_MEMBERS_SQL = _members_sql("densite_urbaine")
TIER_SEGMENTS_SQL = _segments_sql("segment_prix", True)
TIER_DEPARTMENT_DETAIL_SQL = _detail_sql("segment_prix", True)
TIER_CLASS_TOTALS_SQL = _class_totals_sql("segment_prix")
TIER_ENERGY_RATIOS_SQL = _ratios_sql("segment_prix", OTHER_EFFICIENT)
TIER_VOLATILITY_SQL = _volatility_sql("segment_prix", True)
TIER_CORRELATION_SQL = _correlation_sql("segment_prix", False)
TIER_MEMBERS_SQL = _members_sql("segment_prix", True)
