"""Rules for audit status, mandatory audit limits and filing deadlines."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Estonian for "yes", as used in the register's data.
AUDITED = "Jah"

# A report is due within six months of its period end.
FILING_DEADLINE_DAYS = 183


@dataclass(frozen=True)
class AuditLimits:
    """Revenue and asset limits, in euros, above which an entity requires an audit."""

    revenue: int | Column = 2_000_000
    assets: int | Column = 1_500_000

    def over_revenue(self) -> Column:
        """Check whether ``revenue`` exceeds its limit. Nulls evaluate to false."""
        return (F.col("revenue") > self.revenue).eqNullSafe(True)

    def over_assets(self) -> Column:
        """Check whether ``assets`` exceeds its limit. Nulls evaluate to false."""
        return (F.col("assets") > self.assets).eqNullSafe(True)

    def over_either(self) -> Column:
        """Check whether at least one limit is exceeded."""
        return self.over_revenue() | self.over_assets()


CURRENT_LIMITS = AuditLimits()


def is_audited() -> Column:
    """Check whether the staged ``audited`` value exactly equals ``AUDITED`` (null-safe)."""
    return F.col("audited").eqNullSafe(AUDITED)


def document_id() -> Column:
    """The key of a published count, such as ``2023_audited_Jah``. Nulls are written as nothing."""
    return F.concat_ws(
        "", F.col("fiscal_year").cast("string"), F.lit("_audited_"), "audited"
    )
