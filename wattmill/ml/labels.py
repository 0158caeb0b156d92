"""Label transform options and the inverse transform from model output to a meter reading."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expm1

from wattmill.functions.numeric import clip_at_zero
from wattmill.functions.units import from_kwh


@dataclass(frozen=True)
class LabelTransform:
    """Whether the label is ``ln(1 + reading)``, and whether all readings are converted to kWh.

    Both flags are saved with the model to keep training and scoring consistent.
    """

    log_label: bool = False
    fix_units: bool = False

    def to_reading(self, model_output: Column) -> Column:
        """Convert model output to a reading in the meter's native unit, clipped at zero."""
        energy = clip_at_zero(expm1(model_output) if self.log_label else model_output)
        return from_kwh(energy) if self.fix_units else energy
