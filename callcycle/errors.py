"""Exceptions raised to abort a job on data quality or publishing failures."""

from pyspark.sql import DataFrame


class DataQualityError(RuntimeError):
    """A blocking data quality check failed."""


class PublishError(RuntimeError):
    """Publishing was rejected, or the published output does not match its source."""


class DeliveryError(PublishError):
    """Delivery to some managers' folders failed. ``statuses`` holds the status of every folder."""

    def __init__(self, message: str, statuses: DataFrame):
        super().__init__(message)
        self.statuses = statuses
