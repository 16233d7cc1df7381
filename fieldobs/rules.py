"""Default thresholds, areas and seasons used by the jobs."""

from dataclasses import dataclass


@dataclass(frozen=True)
class BoundingBox:
    """A rectangle in WGS84 degrees, with inclusive bounds."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float


# The country's name in the boundary table, and its bounding box.
COUNTRY = "Finland"
NATIONAL_BOX = BoundingBox(
    lat_min=59.719384, lat_max=70.095071, lon_min=19.032174, lon_max=31.587662
)

GLOBAL_BOX = BoundingBox(lat_min=-90, lat_max=90, lon_min=-180, lon_max=180)

# Identification confidence thresholds for ingestion (>=), statistics (>) and atlas comparison (>=).
INGEST_CONFIDENCE = 0.7
CLEAN_CONFIDENCE = 0.9
ATLAS_CONFIDENCE = 0.95

# The default breeding season (May to July), and the seasons for species marked early or late in the species list.
BREEDING_MONTHS = (5, 6, 7)
EARLY_BREEDING_MONTHS = (3, 4, 5, 6, 7)
LATE_BREEDING_MONTHS = (6, 7, 8)

# Atlas breeding classes that mark a species as recorded in a square, from weakest to strongest evidence.
RECORDED_CLASSES = (
    "MY.atlasClassEnumA",
    "MY.atlasClassEnumB",
    "MY.atlasClassEnumC",
    "MY.atlasClassEnumD",
)

# Minimum atlas model value for a species to be expected in a square.
EXPECTED_SPECIES_THRESHOLD = 1.0

# Recording modes supported by the app.
RECORDING_TYPES = ("direct", "interval", "point")

SQUARE_METRES = 10_000
HEXAGON_DEGREES = 0.2
SAMPLE_ROWS = 100_000

# An inactivity gap longer than this ends a session (a user outing or a bird encounter).
SESSION_GAP_SECONDS = 30 * 60

# Cell sizes in km for public maps, and the minimum number of distinct users required to publish a cell.
PUBLIC_CELL_SIZES = (1, 10, 50, 100)
PUBLIC_CELL_MIN_USERS = 3
