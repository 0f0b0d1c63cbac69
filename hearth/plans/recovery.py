"""Sale lines that the cleaning drops only for the way they are written, and those set aside."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.config import DEFAULT_DEPARTMENTS, DEFAULT_YEARS
from hearth.functions.text import is_missing_token
from hearth.plans.silver import clean_sale_lines, sale_parts, sale_reason, select_sale_files, with_reject_reason


# White space is that of any alphabet, such as the narrow spaces that part thousands.
def _without_space(column: str) -> Column:
    return F.regexp_replace(column, r"(?U)\s", "")


def _stripped(column: str) -> Column:
    return F.regexp_replace(column, r"(?U)^\s+|\s+$", "")


def failed_fields(departments: Sequence[str]) -> Column:
    """Sorted names of the fields that fail the line rules, from the columns of ``sale_parts``."""
    fails = {
        "code_departement": ~F.coalesce(F.col("code_departement").isin(*departments), F.lit(False)),
        "date_mutation": F.col("_date").isNull(),
        "surface_reelle_bati": is_missing_token("_surface_raw") | F.col("_surface").isNull() | (F.col("_surface") <= 0),
        "valeur_fonciere": is_missing_token("_value_raw") | F.col("_value").isNull(),
    }
    return F.array_compact(F.array(*[F.when(failed, name) for name, failed in fails.items()]))


def mended(lines: DataFrame) -> DataFrame:
    """Sale lines with numbers, dates and departments in the form that the cleaning reads.

    Numbers and departments lose all white space, dates that around them; an ISO date is
    turned day first. A department of one digit gets its zero, and an absent one is the
    beginning of a full commune code.
    """
    department, commune = _without_space("code_departement"), _stripped("code_commune")
    known = F.when(department.rlike("^[0-9]$"), F.concat(F.lit("0"), department)).otherwise(department)
    return lines.withColumns({
        "valeur_fonciere": _without_space("valeur_fonciere"),
        "surface_reelle_bati": _without_space("surface_reelle_bati"),
        "date_mutation": F.regexp_replace(_stripped("date_mutation"), r"^(\d{4})-(\d{2})-(\d{2})$", "$3/$2/$1"),
        "code_departement": F.when(~is_missing_token(department), known).when(F.length(commune) == 5, F.substring(commune, 1, 2)),
    })


def recover_sales(records: DataFrame, quarantine: str, years: Sequence[int] = DEFAULT_YEARS,
                  departments: Sequence[str] = DEFAULT_DEPARTMENTS) -> DataFrame:
    """Dropped sale lines that pass once mended, as silver sales with the fields that failed before.

    Lines that still fail are written to ``quarantine`` as landed, each with its reason; a
    rerun replaces them. Lines of other departments are no faults and are left out. So each
    line read is a clean sale, a recovered one, in quarantine or out of scope.
    """
    lines = select_sale_files(records, years).select("*", F.struct(*records.columns).alias("line"))
    judged = sale_parts(lines, ["line"]).where(sale_reason(departments).isNotNull())
    dropped = mended(judged.select("line.*", "line", failed_fields(departments).alias("champs_repares")))
    failing = with_reject_reason(dropped, departments, ["line"]).where("reason <> 'out_of_scope'")
    failing.select("line.*", "reason").write.mode("overwrite").parquet(quarantine)
    return clean_sale_lines(dropped, departments, ["champs_repares"])
