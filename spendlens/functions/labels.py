"""Business labels. In every rule the first matching branch wins."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def feasibility_tier(col: Column | str) -> Column:
    """Tier of a 0-1 feasibility; null and anything below 0.3 are blocked."""
    f = _c(col)
    return (
        F.when(f == 1, "Éxito Asegurado")
        .when(f >= 0.7, "Alta Probabilidad")
        .when(f >= 0.3, "Dificultad Media-Alta")
        .otherwise("Bloqueado")
    )


def alert_severity(total: Column | str, threshold: float = 15000) -> Column:
    """Severity of a split-purchase window total; ``OK`` at or below the threshold."""
    t = _c(total)
    return (
        F.when(t > 50000, "CRÍTICO")
        .when(t > 30000, "ALTO")
        .when(t > threshold, "MEDIO")
        .otherwise("OK")
    )


def concentration_risk(score: Column | str) -> Column:
    """Risk band of a rounded HHI score."""
    s = _c(score)
    return F.when(s > 2500, "RIESGO ALTO").when(s > 1500, "RIESGO MEDIO").otherwise("BAJO RIESGO")


def hhi_label(score: Column | str) -> Column:
    """Market-structure label of a rounded HHI score."""
    s = _c(score)
    return (
        F.when(s > 2500, "Altamente Concentrado")
        .when(s > 1500, "Moderadamente Concentrado")
        .otherwise("Competitivo")
    )


def favoritism_severity(months: Column | str) -> Column:
    """Severity of a supplier leading a department in this many months."""
    m = _c(months)
    return (
        F.when(m >= 6, "FAVORITISM SISTEMÁTICO")
        .when(m >= 3, "FAVORITISM RECURRENTE")
        .otherwise("AISLADO")
    )


TOP_CANDIDATE = "TOP CANDIDATO ACUERDO MARCO"
SECONDARY_CANDIDATE = "CANDIDATO SECUNDARIO"
NOT_PRIORITISED = "NO PRIORIZADO"


def candidacy_status(eligible: Column | str, rank: Column | str) -> Column:
    """Framework-agreement status from eligibility and the composite-score rank."""
    e, r = _c(eligible), _c(rank)
    return (
        F.when(e & (r <= 3), TOP_CANDIDATE)
        .when(e & (r <= 6), SECONDARY_CANDIDATE)
        .otherwise(NOT_PRIORITISED)
    )
