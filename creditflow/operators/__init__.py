"""Table-level transformations: journeys, attribution models, loads, rollups."""
