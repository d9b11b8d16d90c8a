"""Avoided CO2 at a flat grid factor."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grid factor in tonnes of CO2 per MWh, and the yearly tonnes one car emits
# and one tree absorbs, used for the equivalents.
DEFAULT_GRID_FACTOR = 0.45
TONNES_PER_CAR = 4.6
TONNES_PER_TREE = 0.021

# Tonnes of CO2 per MWh generated, by source; sources not listed count as free of emissions.
EMISSION_FACTORS = {"Coal": 0.91, "Gas": 0.41, "Oil": 0.75, "Bioenergy": 0.23, "Other Fossil": 0.65}


def co2_avoided(energy, factor: float = DEFAULT_GRID_FACTOR) -> Column:
    """Energy times the grid factor."""
    c = F.col(energy) if isinstance(energy, str) else energy
    return c * F.lit(float(factor))
