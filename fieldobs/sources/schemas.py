"""Schemas for all inputs and the stored observation tables.

``line_no`` is a row's unique position in its source and ``received_at`` is its arrival time. Both are
ingestion metadata, so the readers add them when the source files don't include them.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()


def columns(base: StructType | None = None, /, **types: DataType) -> StructType:
    """Build a schema of nullable columns, appended to the fields of ``base`` if given."""
    return StructType(
        [
            *(base or ()),
            *(StructField(name, data_type) for name, data_type in types.items()),
        ]
    )


RECORDINGS = columns(
    line_no=BIGINT,
    rec_id=TEXT,
    user_anon=TEXT,
    date=TEXT,
    time=TEXT,
    len=DOUBLE,
    dur=DOUBLE,
    real_obs=BOOLEAN,
    rec_type=TEXT,
    point_count_loc=TEXT,
    lat=DOUBLE,
    lon=DOUBLE,
    url=TEXT,
    received_at=TIMESTAMP,
)

IDENTIFICATIONS = columns(
    line_no=BIGINT,
    result_id=TEXT,
    rec_id=TEXT,
    species=TEXT,
    prediction=DOUBLE,
    orig_prediction=DOUBLE,
    song_start=DOUBLE,
    isseen=BOOLEAN,
    isheard=BOOLEAN,
    feedback=TEXT,
    model_version=TEXT,
    received_at=TIMESTAMP,
)

APP_SPECIES = columns(species=TEXT, count=BIGINT, breedingtime=TEXT)
SPECIES_LIST = columns(APP_SPECIES, accepted_species=TEXT, identifier=TEXT)
TAXONOMY = columns(line_no=BIGINT, scientific_name=TEXT, synonyms=TEXT, identifier=TEXT)
ATLAS_SQUARES = columns(line_no=BIGINT, ykj_n=INT, ykj_e=INT, square_name=TEXT)
BOUNDARIES = columns(
    name=TEXT, polygon_no=INT, ring_no=INT, vertex_no=INT, lon=DOUBLE, lat=DOUBLE
)

LINES = columns(line_no=BIGINT, line=TEXT)
LINES_OF_FILES = columns(line_no=BIGINT, file_name=TEXT, line=TEXT)
DOCUMENTS = columns(file_name=TEXT, body=TEXT)

OBSERVATIONS = columns(
    user_anon=TEXT,
    date=TEXT,
    time=TEXT,
    rec_type=TEXT,
    point_count_loc=TEXT,
    lat=DOUBLE,
    lon=DOUBLE,
    url=TEXT,
    year=INT,
    month=INT,
    day=INT,
    species=TEXT,
    prediction=DOUBLE,
    song_start=DOUBLE,
    rec_id=TEXT,
    result_id=TEXT,
    isseen=BOOLEAN,
    isheard=BOOLEAN,
    accepted_species=TEXT,
    identifier=TEXT,
)
GRIDDED_OBSERVATIONS = columns(OBSERVATIONS, n=INT, e=INT)
