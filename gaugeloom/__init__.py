"""Water-level analytics on Spark: from raw gauge and weather files to scored forecasts."""

from gaugeloom.domain import Scope

__all__ = ["Scope"]
__version__ = "0.1.0"
