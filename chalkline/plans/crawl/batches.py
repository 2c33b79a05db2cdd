"""Batch metadata that identifies which extraction run produced a row."""

from dataclasses import dataclass, field
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


@dataclass(frozen=True)
class Batch:
    """A run's id and timestamp, generated once so they stay consistent across tables and task retries."""

    batch_id: str = field(default_factory=lambda: str(uuid4()))
    extracted_at: datetime = field(default_factory=lambda: datetime.now(UTC))

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add the ``batch_id`` and ``extracted_at`` audit columns."""
        return df.withColumns(
            {"batch_id": lit(self.batch_id), "extracted_at": lit(self.extracted_at)}
        )
