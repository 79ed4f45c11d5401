"""Field-sales analytics on Spark: visit plan adherence, store orders and invoiced revenue."""

from callcycle.errors import DataQualityError, DeliveryError, PublishError
from callcycle.rules import Rules, WeekBand

__all__ = ["DataQualityError", "DeliveryError", "PublishError", "Rules", "WeekBand"]
