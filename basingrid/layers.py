"""Column names and constants shared by the tile, block and cell tables."""

# Input features of the flash-flood models, in output order.
FLASH_LAYERS = (
    "twi",
    "geofloodindex_local",
    "finalelevationstream_local",
    "distancestream_local",
    "finalcontribarea_local",
    "geofloodindex_nonlocal",
    "finalelevationstream_nonlocal",
    "distancestream_nonlocal",
    "finalcontribarea_nonlocal",
)

# Input features of the riverine flood models.
RIVERINE_FEATURES = (
    "twi",
    "riverinefloodindex_100_local",
    "riverinefloodindex_100_nonlocal",
    "riverinefloodindex_500_local",
    "riverinefloodindex_500_nonlocal",
    "finalelevationstream_nonlocal",
    "distancestream_nonlocal",
    "finalcontribarea_nonlocal",
)

# Label sources: the annual probabilities of flash and riverine flooding, and the runoff in inches
# at which a cell floods.
HEATMAPS = ("heatmap_pluvial", "heatmap_fluvial")
THRESHOLD_RUNOFF = "threshold_runoff"

TILE_LAYERS = (*FLASH_LAYERS, *HEATMAPS, THRESHOLD_RUNOFF)

TILE_KEY = ("huc", "idx_0", "idx_1")
TILE_GEOMETRY_COLUMNS = ("dims", "lat", "lon", "crs")
TILE_SIDE = 256

GRID_KEY = ("huc", "cell_row", "cell_col")

BLOCK_KEY = ("huc", "row_off", "col_off")
NODATA_ELEVATION = -9999.0

# Default runoff level, in inches, for labelling and scoring jobs.
DEFAULT_LEVEL = 4
