"""Rule columns: risk labels, purchase decisions, bands, segment names and checklists.

The Spanish labels are data values shown to users and matched by later rules,
so they are kept verbatim.  Every rule is a ``when`` chain evaluated by Spark.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Risk label by upper bound of the score (closed): label for score <= bound.
RISK_LABEL_BOUNDS = [
    (0.08, "Muy confiable"),
    (0.15, "Confiable"),
    (0.25, "Con precaución"),
    (0.40, "Riesgoso"),
]
RISK_LABEL_TOP = "Muy riesgoso"


@dataclass(frozen=True)
class DecisionCuts:
    """Strict upper bounds of the purchase decisions."""

    recommended: float = 0.15
    caution: float = 0.25


CORE_DECISION = DecisionCuts(0.15, 0.25)
EXPLORATORY_DECISION = DecisionCuts(0.14, 0.25)

# Cluster names by rank of ascending mean risk; two clusters use the pair.
CLUSTER_RANK_NAMES = [
    "Menor nivel de alerta",
    "Comportamiento estable",
    "Desgaste visible",
    "Alertas de seguridad",
    "Alertas eléctricas o térmicas",
    "Riesgo elevado",
    "Riesgo alto",
    "Riesgo muy alto",
]
TWO_CLUSTER_NAMES = ["Menor nivel de alerta", "Mayor nivel de alerta"]

OUTSIDE_LOW_SEGMENT = "Alto nivel de alerta"
UNSPLIT_LOW_SEGMENT = "Base confiable"

# The five component families, in report order, and their checklist of codes.
FAMILIES = [
    "seguridad_pasiva",
    "seguridad_activa_control",
    "propulsion_electrico_termico",
    "asistencia_visibilidad",
    "otros",
]
OTHER_FAMILY = "otros"

# Pre-purchase checklist codes in rule order, and the fallback code.
CHECK_CODES = [
    "fuel_electrical",
    "brakes_steering",
    "general_wear",
    "structure_airbags",
    "engine_transmission",
    "crash_history",
    "wiring_leaks",
    "critical_safety",
]
GENERAL_CHECK = "general_inspection"


def risk_label(score: Column) -> Column:
    expr = None
    for bound, label in RISK_LABEL_BOUNDS:
        expr = F.when(score <= bound, label) if expr is None else expr.when(score <= bound, label)
    return expr.otherwise(RISK_LABEL_TOP)


def purchase_decision(score: Column, cuts: DecisionCuts = CORE_DECISION) -> Column:
    """Decision from strict cuts; anything else, a null score included, is not recommended."""
    return (F.when(score < cuts.recommended, "Recomendado")
            .when(score < cuts.caution, "Con precaución")
            .otherwise("No recomendado"))


def percentile_band(pct: Column) -> Column:
    return (F.when(pct <= 0.33, "low").when(pct <= 0.66, "middle")
            .when(pct.isNotNull(), "high").otherwise("unknown"))


def issue_pattern(label: Column) -> Column:
    low = F.lower(label)
    return (F.when(low.contains("eléctrico") | low.contains("combustible"), "electrical_fuel")
            .when(low.contains("seguridad"), "safety_control")
            .when(low.contains("desgaste") | low.contains("antigüedad"), "wear")
            .when(low.contains("base confiable"), "none_dominant")
            .when(low.contains("alto riesgo crítico"), "critical")
            .otherwise("inconclusive"))


def cluster_description(risk: Column, crash: Column, fire: Column, injured: Column,
                        age: Column, complaints: Column) -> Column:
    """Rule-based description of a segment from its members' means."""
    return (F.when((risk >= 0.25) | (crash >= 0.25) | (injured >= 0.18), "major_alerts")
            .when((fire >= 0.05) & (fire >= crash) & (fire >= injured), "electrical_thermal")
            .when((crash >= 0.10) | (injured >= 0.08), "safety_injury")
            .when((age >= 6) & (complaints >= 100), "wear")
            .otherwise("stable"))


def rank_cluster_label(rank: Column, clusters: Column) -> Column:
    """Name of the segment at 1-based ``rank`` of ascending mean risk among ``clusters``."""
    names = F.array(*[F.lit(n) for n in CLUSTER_RANK_NAMES])
    pair = F.array(*[F.lit(n) for n in TWO_CLUSTER_NAMES])
    ranked = F.element_at(names, F.least(rank, F.lit(len(CLUSTER_RANK_NAMES))).cast("int"))
    return F.when(clusters == 2, F.element_at(pair, rank.cast("int"))).otherwise(ranked)


def rule_cluster_label(crash: Column, injured: Column, fire: Column, risk: Column,
                       complaints: Column, complaints_median: Column) -> Column:
    """Threshold-based segment names of the exploratory analysis."""
    return (F.when((crash > 0.25) | (injured > 0.20), "Alto riesgo de seguridad")
            .when(fire > 0.08, "Riesgo eléctrico o combustible")
            .when(risk < 0.15, "Base confiable")
            .when(complaints > complaints_median, "Desgaste y volumen alto")
            .otherwise("Riesgo moderado"))


@dataclass(frozen=True)
class SubclusterNames:
    safety: str
    fuel: str
    volume: str
    age: str
    base: str


CORE_SUBCLUSTER_NAMES = SubclusterNames(
    "Alertas de seguridad", "Alertas eléctricas o de combustible", "Muchos reportes acumulados",
    "Mayor desgaste por antigüedad", "Base confiable")
EXPLORATORY_SUBCLUSTER_NAMES = SubclusterNames(
    "Riesgo de seguridad moderado", "Riesgo eléctrico o combustible", "Alto volumen de quejas (desgaste)",
    "Vehículos con mayor antigüedad", "Base confiable")


def subcluster_label(crash: Column, injured: Column, fire: Column, complaints: Column, age: Column,
                     complaints_median: Column, age_median: Column,
                     names: SubclusterNames = CORE_SUBCLUSTER_NAMES) -> Column:
    return (F.when((crash > 0.15) | (injured > 0.10), names.safety)
            .when(fire > 0.05, names.fuel)
            .when(complaints > complaints_median, names.volume)
            .when(age > age_median, names.age)
            .otherwise(names.base))


def inspection_checks(label: Column, top_issue: Column, crash: Column, fire: Column,
                      injured: Column, limit: int = 5) -> Column:
    """Codes of the inspection rules that fire, in rule order, first ``limit``."""
    lab = F.coalesce(F.lower(label), F.lit(""))
    top = F.coalesce(F.lower(top_issue), F.lit(""))
    fired = [
        lab.contains("eléctrico") | lab.contains("combustible") | top.contains("fuel") | top.contains("electrical"),
        lab.contains("seguridad") | top.contains("air bags") | top.contains("brakes") | top.contains("steering"),
        lab.contains("desgaste") | lab.contains("antigüedad") | top.contains("suspension"),
        top.contains("structure") | top.contains("air bags"),
        top.contains("power train") | top.contains("engine") | top.contains("propulsion"),
        F.coalesce(crash, F.lit(0.0)) > 0.15,
        F.coalesce(fire, F.lit(0.0)) > 0.05,
        F.coalesce(injured, F.lit(0.0)) > 0.10,
    ]
    codes = F.array_compact(F.array(*[F.when(cond, F.lit(code)) for cond, code in zip(fired, CHECK_CODES)]))
    return F.when(F.size(codes) == 0, F.array(F.lit(GENERAL_CHECK))).otherwise(F.slice(codes, 1, limit))
